"""Contact consolidation: many differently shaped sheets merged into one master list.

Sheets arrive as one grid table ``(source_id, row_no, cells)``.  Header roles
are computed as data (one row per source) and broadcast back onto the grid,
so the plan does not grow with the number of sources.  Matching is two
equi-joins against per-key first-row tables; NULL keys are split off before
each lookup so blank cells never pile into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.text import blank_to_null, normalize_email, normalize_phone
from canvass.functions.time import date_literal, format_stamp
from canvass.operators.sequence import number_within
from canvass.session import AS_OF, checkpoint_root
from canvass.sources.tables import broadcast_if_small

HEADER_ROW = 1
ROLES = ["email", "first", "last", "phone", "stamp"]
ROLE_COLUMNS = {"email": "email_col", "first": "first_col", "last": "last_col", "phone": "phone_col",
                "stamp": "stamp_col"}

# Source validation messages, as written back to the registry sheet.
MISSING_SHEET = ("Issue accessing worksheet. Check that worksheet title is correctly copied in "
                 "configuration sheet. ")
NO_KEY_COLUMN = "No email or phone column, or columns are mislabeled. "
NO_NAME_COLUMN = "No first name nor last name columns, or columns are mislabeled. "
SYNCED_PREFIX = "Last Synced "

MASTER_COLUMNS = ["row_no", "first_name", "last_name", "email", "phone"]
CONFORMED_COLUMNS = ["source_id", "source_order", "row_no", "first_name", "last_name", "email", "phone",
                     "stamped"]

INSERT, SET_PHONE, SET_EMAIL, NOOP, REJECT = "insert", "set_phone", "set_email", "noop", "reject"


def header_role(cell: Column) -> Column:
    """Role of one lower-cased header cell: the first rule it meets."""
    h = F.lower(cell)
    return (
        F.when(h.contains("email"), "email")
        .when(h.contains("name") & h.contains("first"), "first")
        .when(h.contains("name") & h.contains("last"), "last")
        .when(h.contains("phone"), "phone")
        .when(h.contains("synced date"), "stamp")
    )


def resolve_columns(registry: DataFrame, grid: DataFrame) -> DataFrame:
    """0-based position of each role in every registered sheet's header; the
    rightmost cell wins a role."""
    headers = grid.where(F.col("row_no") == HEADER_ROW).join(
        broadcast_if_small(registry.select("source_id")), "source_id", "left_semi"
    )
    cells = headers.select("source_id", F.posexplode_outer("cells").alias("pos", "cell"))
    roles = cells.select("source_id", "pos", header_role(F.col("cell")).alias("role"))
    return roles.groupBy("source_id").agg(
        *[F.max(F.when(F.col("role") == r, F.col("pos"))).cast("int").alias(ROLE_COLUMNS[r]) for r in ROLES]
    )


def validate_sources(registry: DataFrame, grid: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Per registered source: valid flag and accumulated error text."""
    roles = roles if roles is not None else resolve_columns(registry, grid)
    present = grid.select(F.col("source_id").alias("_present")).distinct()
    joined = registry.join(present, registry["source_id"] == present["_present"], "left").join(
        roles, "source_id", "left"
    )
    no_key = F.col("email_col").isNull() & F.col("phone_col").isNull()
    no_name = F.col("first_col").isNull() & F.col("last_col").isNull()
    errors = F.when(F.col("_present").isNull(), F.lit(MISSING_SHEET)).otherwise(
        F.nullif(
            F.concat(F.when(no_key, F.lit(NO_KEY_COLUMN)).otherwise(""),
                     F.when(no_name, F.lit(NO_NAME_COLUMN)).otherwise("")),
            F.lit(""),
        )
    )
    return joined.select(
        "source_id", "source_order", errors.isNull().alias("valid"), errors.alias("errors"),
        *[ROLE_COLUMNS[r] for r in ROLES],
    )


def source_status(validation: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Status line per source: its errors, or ``Last Synced MM/dd/yyyy``."""
    return validation.select(
        "source_id",
        F.coalesce(F.col("errors"), F.concat(F.lit(SYNCED_PREFIX), format_stamp(date_literal(as_of), "date")))
        .alias("status"),
    )


def conform_contacts(grid: DataFrame, validation: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Data rows of valid sources projected to names, match keys and stamp flag.

    The per-source role table has one row per registered source, so its
    broadcast is proven by the registry's size (``bound``) when given.
    """
    valid = validation.where(F.col("valid")).select("source_id", "source_order", *ROLE_COLUMNS.values())
    rows = grid.where(F.col("row_no") > HEADER_ROW).join(broadcast_if_small(valid, bound=bound), "source_id")

    def cell(role: str) -> Column:
        return F.get(F.col("cells"), F.col(ROLE_COLUMNS[role]))

    return rows.select(
        "source_id", "source_order", "row_no",
        blank_to_null(cell("first")).alias("first_name"),
        blank_to_null(cell("last")).alias("last_name"),
        normalize_email(cell("email")).alias("email"),
        normalize_phone(cell("phone")).alias("phone"),
        F.coalesce(cell("stamp") != "", F.lit(False)).alias("stamped"),
    )


def pending_contacts(conformed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows with no stamp in the sheet and no ledger entry."""
    done = ledger.select("source_id", "row_no")
    cols = conformed.columns
    return conformed.where(~F.col("stamped")).join(done, ["source_id", "row_no"], "left_anti").select(*cols)


def master_keys(master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First master row per email key and per phone key (NULL keys dropped)."""
    by_email = (
        master.select(normalize_email("email").alias("_k"), "row_no").where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.min("row_no").alias("_row"))
    )
    by_phone = (
        master.select(normalize_phone("phone").alias("_k"), "row_no").where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.min("row_no").alias("_row"))
    )
    return by_email, by_phone


def _lookup(df: DataFrame, key_col: str, keys: DataFrame, out_col: str) -> DataFrame:
    """Left lookup of ``key_col`` in ``keys``; NULL keys bypass the join."""
    cols = df.columns
    keyed = df.where(F.col(key_col).isNotNull())
    hit = keyed.join(keys, keyed[key_col] == keys["_k"], "left").select(
        *[keyed[c] for c in cols], F.col("_row").alias(out_col)
    )
    blank = df.where(F.col(key_col).isNull()).withColumn(out_col, F.lit(None).cast("bigint"))
    return hit.unionByName(blank)


def match_contacts(pending: DataFrame, master: DataFrame) -> DataFrame:
    """Each pending row with the first master row sharing its email key and,
    separately, its phone key."""
    by_email, by_phone = master_keys(master)
    with_email = _lookup(pending, "email", by_email, "email_row")
    return _lookup(with_email, "phone", by_phone, "phone_row")


def classify_contacts(matched: DataFrame) -> DataFrame:
    """Add ``action`` and ``conflict`` (email and phone match different rows)."""
    e, p = F.col("email"), F.col("phone")
    er, pr = F.col("email_row"), F.col("phone_row")
    action = (
        F.when(e.isNull() & p.isNull(), REJECT)
        .when(er.isNull() & pr.isNull(), INSERT)
        .when(er.isNotNull() & p.isNotNull() & pr.isNull(), SET_PHONE)
        .when(pr.isNotNull() & e.isNotNull() & er.isNull(), SET_EMAIL)
        .otherwise(NOOP)
    )
    conflict = F.coalesce(er.isNotNull() & pr.isNotNull() & (er != pr), F.lit(False))
    return matched.withColumn("action", action).withColumn("conflict", conflict)


def _batch_order() -> Column:
    return F.struct(F.col("source_order"), F.col("row_no"))


def dedupe_inserts(classified: DataFrame) -> DataFrame:
    """Among inserts, keep a row only when no earlier insert (by source order,
    then row) shares its email key or its phone key.

    The first insert per key comes from an aggregation joined back, not from
    a window, so a popular key never gathers its rows in one task.
    """
    inserts = classified.where(F.col("action") == INSERT).withColumn("_order", _batch_order())
    first_email = inserts.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("_fe")).agg(
        F.min("_order").alias("_first_e"))
    first_phone = inserts.where(F.col("phone").isNotNull()).groupBy(F.col("phone").alias("_fp")).agg(
        F.min("_order").alias("_first_p"))
    with_e = inserts.join(first_email, inserts["email"] == first_email["_fe"], "left")
    with_p = with_e.join(first_phone, F.col("phone") == F.col("_fp"), "left")
    kept = (F.col("email").isNull() | (F.col("_order") == F.col("_first_e"))) & (
        F.col("phone").isNull() | (F.col("_order") == F.col("_first_p"))
    )
    return with_p.select(*[c for c in classified.columns], kept.alias("kept"))


def patch_contacts(master: DataFrame, classified: DataFrame) -> DataFrame:
    """Master rows with new emails or phones written onto the matched rows;
    the last patch by (source order, row) wins."""
    new_email = (
        classified.where(F.col("action") == SET_EMAIL)
        .groupBy(F.col("phone_row").alias("_pe_row"))
        .agg(F.max_by("email", _batch_order()).alias("_new_email"))
    )
    new_phone = (
        classified.where(F.col("action") == SET_PHONE)
        .groupBy(F.col("email_row").alias("_pp_row"))
        .agg(F.max_by("phone", _batch_order()).alias("_new_phone"))
    )
    patched = master.join(new_email, master["row_no"] == new_email["_pe_row"], "left").join(
        new_phone, F.col("row_no") == F.col("_pp_row"), "left"
    )
    return patched.select(
        "row_no", "first_name", "last_name",
        F.when(F.col("_pe_row").isNotNull(), F.col("_new_email")).otherwise(F.col("email")).alias("email"),
        F.when(F.col("_pp_row").isNotNull(), F.col("_new_phone")).otherwise(F.col("phone")).alias("phone"),
    )


def merge_contacts(deduped: DataFrame, master: DataFrame) -> DataFrame:
    """New master rows for the kept inserts, numbered after the old last row
    in (source order, source row) order."""
    last_row = master.agg(F.max("row_no")).first()[0] or 0
    kept = deduped.where(F.col("kept"))
    ranked = number_within(kept, [], [F.col("source_order").asc(), F.col("row_no").asc()], "_rank")
    return ranked.select(
        (F.lit(last_row) + F.col("_rank")).cast("bigint").alias("row_no"),
        "first_name", "last_name", "email", "phone",
    )


def mark_synced(classified_deduped: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Ledger rows for every handled pending row except held-back inserts."""
    held = (F.col("action") == INSERT) & ~F.coalesce(F.col("kept"), F.lit(True))
    return classified_deduped.where(~held).select(
        "source_id", "row_no", date_literal(as_of).alias("synced_date")
    )


def attach_kept(classified: DataFrame, deduped: DataFrame) -> DataFrame:
    """The classified rows with the ``kept`` flag of inserts (NULL otherwise)."""
    flags = deduped.select(F.col("source_id").alias("_s"), F.col("row_no").alias("_r"), "kept")
    joined = classified.join(
        flags, (classified["source_id"] == flags["_s"]) & (classified["row_no"] == flags["_r"]), "left"
    )
    return joined.drop("_s", "_r")


def consolidate_contacts(
    registry: DataFrame, grid: DataFrame, master: DataFrame, ledger: DataFrame,
    as_of: dt.datetime = AS_OF,
) -> dict[str, DataFrame]:
    """One consolidation batch: new master, ledger rows, statuses and the
    per-row decisions.

    The pending rows, their matches and the per-row decisions (action,
    kept) are each computed once and checkpointed; the patched master, the
    appended rows and the ledger are all read from the decisions table, so
    the matching joins run a single time and later steps never recompute
    them after a lost executor.
    """
    checkpoint_root(registry.sparkSession)
    validation = validate_sources(registry, grid).cache()
    conformed = conform_contacts(grid, validation, bound=registry)
    # Checkpoints cut the lineage where a table feeds several branches (the
    # NULL-key splits, the first-per-key lookups), so each is computed once.
    pending = pending_contacts(conformed, ledger).checkpoint(eager=True)
    classified = classify_contacts(match_contacts(pending, master)).checkpoint(eager=True)
    decided = attach_kept(classified, dedupe_inserts(classified)).checkpoint(eager=True)
    deduped = decided.where(F.col("action") == INSERT)
    new_master = patch_contacts(master, decided).unionByName(merge_contacts(deduped, master))
    return {
        "validation": validation,
        "status": source_status(validation, as_of),
        "conformed": conformed,
        "pending": pending,
        "classified": decided.drop("kept"),
        "deduped": deduped,
        "decided": decided,
        "master": new_master,
        "ledger_rows": mark_synced(decided, as_of),
    }


def held_back(decided: DataFrame) -> DataFrame:
    """The inserts that wait for an earlier one with the same key, as pending rows."""
    return decided.where((F.col("action") == INSERT) & ~F.col("kept")).drop("email_row", "phone_row", "action", "conflict", "kept")


def matchable(master: DataFrame, pending: DataFrame) -> DataFrame:
    """The master rows that share a key with a pending row, and the last row, after which new ones are numbered."""
    emails = pending.select(F.col("email").alias("_e")).where("_e IS NOT NULL").distinct()
    phones = pending.select(F.col("phone").alias("_p")).where("_p IS NOT NULL").distinct()
    last = master.agg(F.max("row_no").alias("_last"))
    near = master.join(emails, normalize_email("email") == F.col("_e"), "left_semi").unionByName(
        master.join(phones, normalize_phone("phone") == F.col("_p"), "left_semi")).unionByName(
        master.join(last, F.col("row_no") == F.col("_last"), "left_semi"))
    return near.dropDuplicates(["row_no"])


def drain_held(master: DataFrame, held: DataFrame) -> tuple[DataFrame, int]:
    """Consolidate held-back rows round by round until none is left: (new master, rounds run).

    A round can only match and change master rows that share a key with a held
    row, or that an earlier round has added.  These alone are carried from round
    to round, so a round costs as much as what is still held.  Each round keeps
    at least the first insert, so the loop ends.
    """
    checkpoint_root(master.sparkSession)
    near, rounds = matchable(master, held).checkpoint(), 0
    while not held.isEmpty():
        rounds += 1
        classified = classify_contacts(match_contacts(held, near)).checkpoint()
        decided = attach_kept(classified, dedupe_inserts(classified)).checkpoint()
        added = merge_contacts(decided.where(F.col("action") == INSERT), near)
        near = patch_contacts(near, decided).unionByName(added).checkpoint()
        held = held_back(decided)
    return master.join(near.select("row_no"), "row_no", "left_anti").select(*near.columns).unionByName(near), rounds


def classification_counts_by_source(validation: DataFrame, decided: DataFrame) -> DataFrame:
    """Per valid source: pending rows by outcome of one consolidation run."""
    a = F.col("action")
    kept = F.coalesce(F.col("kept"), F.lit(False))
    counts = decided.groupBy(F.col("source_id").alias("_sid")).agg(
        F.count("*").alias("pending"),
        F.count_if((a == INSERT) & kept).alias("inserted"),
        F.count_if((a == INSERT) & ~kept).alias("held"),
        F.count_if(a == SET_PHONE).alias("set_phone"),
        F.count_if(a == SET_EMAIL).alias("set_email"),
        F.count_if(a == NOOP).alias("noop"),
        F.count_if(F.col("conflict")).alias("conflict"),
        F.count_if(a == REJECT).alias("reject"),
    )
    valid = validation.where(F.col("valid")).select("source_id")
    joined = valid.join(counts, valid["source_id"] == counts["_sid"], "left")
    names = ["pending", "inserted", "held", "set_phone", "set_email", "noop", "conflict", "reject"]
    return joined.select("source_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def master_duplicate_keys(master: DataFrame) -> DataFrame:
    """Email and phone keys carried by two or more master rows."""
    keys = master.select(
        "row_no",
        F.array(
            F.struct(F.lit("email").alias("key_type"), normalize_email("email").alias("key")),
            F.struct(F.lit("phone").alias("key_type"), normalize_phone("phone").alias("key")),
        ).alias("_keys"),
    ).select("row_no", F.inline("_keys")).where(F.col("key").isNotNull())
    return (
        keys.groupBy("key_type", "key")
        .agg(F.count("*").alias("rows"), F.min("row_no").alias("first_row_no"))
        .where(F.col("rows") >= 2)
    )
