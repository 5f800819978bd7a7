"""Risk profiles per receiving account, updated incrementally from daily batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.investigation import merge_profiles, receiver_profiles
from riskloom.session import create_small_dataframe
from riskloom.sources import files
from riskloom.sources.lake import collect_batch_dates
from riskloom.sources.upserts import UpsertTable

PROFILE_SCHEMA = (
    "nameDest string, transactions bigint, alerts bigint, alert_amount double, max_score double, "
    "first_date date, last_date date, last_alert_date date"
)
_JOURNAL_SCHEMA = "revision bigint, days array<date>"


class ReceiverProfiles:
    """The profile table and a journal of the batch dates included in each revision."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._table = UpsertTable(
            spark, f"{root}/profiles", PROFILE_SCHEMA, key=["nameDest"]
        )
        self._journal_path = f"{root}/merged_days"

    def read(self) -> DataFrame:
        """Return the current profile of every account."""
        return self._table.read()

    def merge(self, scored: DataFrame) -> list[date]:
        """Merge complete days of scored rows into the profiles and return the newly merged dates.

        Dates may arrive in any order, and those already merged are skipped. Only accounts that
        were active on the new dates are upserted.
        """
        journal = dict(
            files.read_or_empty(
                self.spark, self._journal_path, _JOURNAL_SCHEMA
            ).collect()
        )
        revisions = self._table.revisions()
        merged_dates = journal[revisions[-1]] if revisions else []
        new_dates = sorted(collect_batch_dates(scored).difference(merged_dates))
        if not new_dates:
            return []

        # Write the journal first: if the merge then fails, its revision is never committed, the
        # entry is ignored, and the retry uses a new revision number.
        revision = max(journal, default=-1) + 1
        entry = create_small_dataframe(
            self.spark, [(revision, merged_dates + new_dates)], _JOURNAL_SCHEMA
        )
        entry.write.mode("append").parquet(self._journal_path)

        incoming = receiver_profiles(scored.filter(F.col("batch_date").isin(new_dates)))
        existing = self._table.read(among=incoming.select("nameDest"))
        self._table.upsert(revision, merge_profiles(existing, incoming))
        return new_dates
