"""Contact consolidation against reference SQL at sf0.01, plus run properties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from canvass.operators import contacts as ops
from canvass.plans import contacts as jobs
from canvass.plans import contacts_sql as sql
from canvass.schemas import MASTER_CONTACTS, SHEET_ROWS, SHEET_SOURCES
from tests.oracle import assert_same

CASES = [
    (jobs.resolve_columns, sql.RESOLVE_COLUMNS_SQL),
    (jobs.validate_sources, sql.VALIDATE_SOURCES_SQL),
    (jobs.source_status, sql.SOURCE_STATUS_SQL),
    (jobs.conform_contacts, sql.CONFORM_CONTACTS_SQL),
    (jobs.pending_contacts, sql.PENDING_CONTACTS_SQL),
    (jobs.match_contacts, sql.MATCH_CONTACTS_SQL),
    (jobs.classify_contacts, sql.CLASSIFY_CONTACTS_SQL),
    (jobs.dedupe_inserts, sql.DEDUPE_INSERTS_SQL),
    (jobs.patch_contacts, sql.PATCH_CONTACTS_SQL),
    (jobs.merge_contacts, sql.MERGE_CONTACTS_SQL),
    (jobs.contact_consolidation, sql.CONTACT_CONSOLIDATION_SQL),
    (jobs.mark_synced, sql.MARK_SYNCED_SQL),
    (jobs.classification_counts_by_source, sql.CLASSIFICATION_COUNTS_BY_SOURCE_SQL),
    (jobs.master_duplicate_keys, sql.MASTER_DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, query):
    assert_same(job(spark, data_dir), query, data_dir)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_identity_clusters_match_union_find(spark, data_dir):
    got = jobs.contact_identity_clusters(spark, data_dir).collect()
    conformed = jobs.conform_contacts(spark, data_dir).collect()
    master = spark.read.parquet(f"{data_dir}/master_contacts.parquet").select(
        "row_no",
        F.nullif(F.lower("email"), F.lit("")).alias("e"),
        F.nullif(F.substring(F.regexp_replace("phone", "[^0-9]", ""), -10, 10), F.lit("")).alias("p"),
    ).collect()
    nodes = [(("master", r.row_no), r.e, r.p) for r in master]
    nodes += [((r.source_id, r.row_no), r.email, r.phone) for r in conformed]
    by_key = {}
    pairs = []
    for node, e, p in nodes:
        pairs.append((node, node))
        for key in (("e", e), ("p", p)):
            if key[1] is None:
                continue
            if key in by_key:
                pairs.append((by_key[key], node))
            else:
                by_key[key] = node
    find = _components(pairs)
    expected = {node: find(node) for node, _, _ in nodes}
    assert len(got) == len(expected)
    for r in got:
        assert (r.cluster_source_id, r.cluster_row_no) == expected[(r.source_id, r.row_no)]


def _made_up_sheet(spark, contacts, master=()):
    """A sheet of (email, phone) rows, its registry, and a master list."""
    cells = [["Email", "Phone", "First Name", "Last Name", "Synced Date"], *([e, p, "A", "B", ""] for e, p in contacts)]
    return (
        spark.createDataFrame([("s", 1, "u", "w", "")], SHEET_SOURCES),
        spark.createDataFrame([("s", k + 1, c) for k, c in enumerate(cells)], SHEET_ROWS),
        spark.createDataFrame([(k, "M", "N", e, p) for k, e, p in master], MASTER_CONTACTS),
    )


def test_consolidation_drains_and_keeps_every_master_row(spark, data_dir):
    out = jobs.consolidation_until_drained(spark, data_dir)
    master = spark.read.parquet(f"{data_dir}/master_contacts.parquet")
    assert out.join(master.select("row_no"), "row_no", "left_anti").count() == out.count() - master.count()
    assert out.select("row_no").distinct().count() == out.count()
    rounds = {r.rounds for r in out.select("rounds").distinct().collect()}
    assert len(rounds) == 1 and rounds.pop() >= 1


def test_rerun_after_snapshot_without_ledger_inserts_nothing_twice(spark, data_dir):
    from canvass.operators import contacts as ops
    from canvass.plans.contacts import empty_ledger

    registry = spark.read.parquet(f"{data_dir}/sheet_sources.parquet")
    grid = spark.read.parquet(f"{data_dir}/sheet_rows.parquet")
    master = spark.read.parquet(f"{data_dir}/master_contacts.parquet")
    first = ops.consolidate_contacts(registry, grid, master, empty_ledger(spark))
    new_master = first["master"].checkpoint(eager=True)
    # The ledger write never happened: the rerun sees the same pending rows.
    second = ops.consolidate_contacts(registry, grid, new_master, empty_ledger(spark))
    inserted_first = first["deduped"].where("kept").select("source_id", "row_no")
    inserted_again = second["deduped"].where("kept").select("source_id", "row_no")
    assert inserted_first.count() > 0
    assert inserted_again.intersect(inserted_first).count() == 0
    keys = new_master.select(F.col("email").alias("k")).where("k IS NOT NULL")
    again = second["master"].join(new_master.select("row_no"), "row_no", "left_anti")
    assert again.join(keys, again["email"] == keys["k"]).count() == 0


def test_identity_clusters_settle_on_a_long_chain(spark):
    from canvass.operators.identity import contact_identity_clusters

    # Made-up chain: each master row shares one key with the row before it and
    # the other key with the row after it, alternating email and phone.
    n = 40
    rows = [(i, "f", "l", f"e{(i + 1) // 2}@x.org", f"555{i // 2:07d}") for i in range(n)]
    master = spark.createDataFrame(rows, "row_no long, first_name string, last_name string, email string, phone string")
    conformed = spark.createDataFrame([], "source_id string, row_no long, email string, phone string")
    got = contact_identity_clusters(master, conformed).collect()
    assert len(got) == n
    assert {(r.cluster_source_id, r.cluster_row_no) for r in got} == {("master", 0)}


def test_identity_rounds_carry_only_unsettled_links(spark, tmp_path):
    from canvass.operators.identity import connected_groups, shared_key_links

    # Made-up rows: 50 pairs with one email each, 50 rows that share nothing, and a chain of 40 rows.
    rows = [(k, [f"pair{k // 2}"], []) for k in range(100)] + [(k, [f"alone{k}"], []) for k in range(100, 150)]
    rows += [(k, [f"chain{(k + 1) // 2}"], [f"chain{k // 2}"]) for k in range(200, 240)]
    links = shared_key_links(spark.createDataFrame(rows, "id long, emails array<string>, phones array<string>"))
    assert links.count() == 50 + 39
    roots = {r.node: r.root for r in connected_groups(links, str(tmp_path)).collect()}
    assert set(roots) == set(range(100)) | set(range(200, 240))
    assert len({roots[k] for k in range(200, 240)}) == 1 and len(set(roots.values())) == 51
    assert all(roots[k] == roots[k + 1] for k in range(0, 100, 2))
    assert spark.read.parquet(f"{tmp_path}/links-1").where("a < 200").isEmpty()
