"""Incremental secret scanning across all versions of all documents.

Each text is a blob, content-addressed by its SHA-256. A ledger records which rule versions have scanned
each blob and their findings, stored as offsets and never as the secrets themselves. A run scans only the
(blob, rule version) pairs missing from the ledger, then joins the findings to every path that references
the blob. Only built-in DataFrame functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.tables import materialize, text_or_empty
from riskloom.operators.skew import salted_join
from riskloom.sources import files


@dataclass(frozen=True)
class Rule:
    """A Java regex whose leftmost non-overlapping matches are secrets. It must not match the empty string.

    A match is dropped if capture group `value_group` has fewer than `min_value_length` characters. `hint` is
    a literal that every match contains, used as a prefilter to skip the regex on texts without it.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 0
    hint: str = ""

    @property
    def version(self) -> str:
        """Version id hashed from the definition, so editing a rule automatically triggers a rescan."""
        definition = repr(
            (self.pattern, self.value_group, self.min_value_length, self.hint)
        )
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Generic secret patterns: an assignment to a sensitive name, a cloud access key id, a long hex string.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published credential formats that the generic patterns miss.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", hint="PRIVATE KEY"),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", hint="_"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=".eyJ"
    ),
    Rule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]{3,}+(?=@)", hint="://"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_FINDINGS_TYPE = "array<struct<rule_version:string,start:bigint,end:bigint>>"
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _matches(rule: Rule) -> Column:
    """Return the lengths of each match, its value and the preceding gap; null if already scanned or no match."""

    def get_lengths(texts: Column) -> Column:
        return F.transform(texts, lambda text: F.length(text))

    pattern = F.lit(rule.pattern)
    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(
        is_pending & F.col("text").contains(rule.hint) & F.regexp_like("text", pattern),
        F.struct(
            F.lit(rule.version).alias("rule_version"),
            get_lengths(F.regexp_extract_all("text", pattern, 0)).alias("match"),
            get_lengths(F.regexp_extract_all("text", pattern, rule.value_group)).alias(
                "value"
            ),
            get_lengths(F.split("text", pattern)).alias("gap"),
        ),
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan rows of `blob`, `text` and pending `rule_versions`, and return their ledger entries."""
    matches = F.array(*map(_matches, rules)).alias("matches")
    scanned = materialize(
        blobs.select("blob", "rule_versions", matches).dropDuplicates(["blob"]),
        "scanned",
    )
    min_lengths = F.create_map(
        *[
            F.lit(value)
            for rule in rules
            for value in (rule.version, rule.min_value_length)
        ]
    )
    # Spark does not return match offsets, so compute each end offset as a running sum of gap and match lengths.
    window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length.match")).alias("start"), "end"
    )
    findings = (
        scanned.select("blob", F.inline(F.array_compact("matches")))
        .select(
            "blob",
            "rule_version",
            F.posexplode(F.arrays_zip("match", "value", "gap")).alias(
                "number", "length"
            ),
        )
        .withColumn(
            "end", F.sum(F.col("length.gap") + F.col("length.match")).over(window)
        )
        .filter(F.col("length.value") >= min_lengths[F.col("rule_version")])
        .groupBy("blob")
        .agg(F.collect_list(finding).alias("findings"))
    )
    return scanned.join(findings, "blob", "left").select(
        "blob",
        "rule_versions",
        F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)).alias("findings"),
    )


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet table of scan results.

    Each row holds both the rule versions that scanned a blob and their findings, so a failed run
    leaves no partial entries, and duplicate rows appended by two runs are harmless.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Return all recorded scans: `blob`, `rule_versions` and `findings`."""
        if files.exists(self.spark, self.path):
            return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)
        schema = StructType.fromDDL(_LEDGER_SCHEMA)
        return self.spark.range(0).select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )

    def _per_blob(self, column: str) -> DataFrame:
        merged = F.array_distinct(F.flatten(F.collect_list(column)))
        return (
            self.entries()
            .filter(F.size(column) > 0)
            .groupBy("blob")
            .agg(merged.alias(column))
        )

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
        path_cols: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Update the ledger with the `text` of all `versions`, and return the findings for each.

        `path_cols` identify a version's location, such as repository, file and revision. The result has
        one row per input row: those columns as the struct `path`, `blob`, and `findings`, an array of
        (`start`, `rule`, `kind`, `end`) ordered by start and then by index in `rules`. Offsets are zero-based
        code point positions with exclusive ends. Null texts are treated as empty, and paths may be null
        or duplicated.
        """
        active_versions = F.lit([rule.version for rule in rules])
        path_struct = F.struct(*path_cols)
        paths = materialize(
            versions.select(path_struct.alias("path"), _blob_hash()), "paths"
        )

        # Pick one representative path per blob, so duplicates are neither scanned nor shuffled to a single task.
        pending = (
            paths.groupBy("blob")
            .agg(F.min(F.xxhash64("path")).alias("holder"))
            .join(self._per_blob("rule_versions"), "blob", "left")
            .withColumn(
                "rule_versions",
                F.coalesce(
                    F.array_except(active_versions, "rule_versions"), active_versions
                ),
            )
            .filter(F.size("rule_versions") > 0)
        )
        pending = materialize(pending, "due-scans")
        if not pending.isEmpty():
            texts = versions.select(
                _blob_hash(), F.xxhash64(path_struct).alias("holder"), text_or_empty()
            )
            _scan_blobs(texts.join(pending, ["blob", "holder"]), rules).write.mode(
                "append"
            ).parquet(self.path)

        def annotate_finding(finding: Column) -> Column:
            index = (
                F.array_position(active_versions, finding["rule_version"]) - 1
            ).cast("int")
            kind = F.get(F.lit([rule.kind for rule in rules]), index)
            return F.struct(
                finding["start"].alias("start"),
                index.alias("rule"),
                kind.alias("kind"),
                finding["end"].alias("end"),
            )

        findings = F.transform(
            F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)), annotate_finding
        )
        return salted_join(paths, self._per_blob("findings"), ["blob"], "left").select(
            "path",
            "blob",
            F.sort_array(
                F.filter(findings, lambda finding: finding["rule"] >= 0)
            ).alias("findings"),
        )
