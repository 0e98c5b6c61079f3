"""Spark-native analytics for volunteer organising and outreach data.

The package turns phone-bank logs into call, caller and persuasion reports,
keeps hub member rosters current from event signups, consolidates contact
sheets into one master list, and builds CRM-subscription and welcome-message
outboxes.  Every operator is a function from DataFrames to a DataFrame; the
``plans`` modules wire them into jobs that read tables from a folder.
"""

from canvass.session import AS_OF, configure_session

__all__ = ["AS_OF", "configure_session"]
