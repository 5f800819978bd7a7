"""Exact substring deduplication: find and remove every long substring that occurs more than once in a corpus.

A corpus-wide suffix array does not fit on one machine, but only suffixes that share their first
`min_length` bytes need to be compared, so it is built in independent buckets:

1. Each window of `min_length` bytes has an *anchor* (minimizer): its lowest-hash substring of a third that
   length. Identical windows have identical anchors. Consecutive windows with the same anchor form an *excerpt*.
2. An anchor that occurs only once cannot be part of a repeat. The remaining excerpts are extracted,
   deduplicated with an occurrence count, and bucketed by anchor.
3. Each bucket's enhanced suffix array is scanned for maximal repeats. Bytes are compared, not hashes.

A substring longer than its excerpts is reported as a chain of overlapping repeats, which is sufficient for
removal. `Repeats.at_full_length` rescans the heads of those chains to report each repeat in full.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    SLICE_BYTES,
    SubstringHashes,
    change_mask,
    to_byte_buffer,
    slice_text_batches,
)
from riskloom.llm.suffix_array import (
    Excerpt,
    anchored_suffixes,
    maximal_repeats,
    sorted_suffixes,
)
from riskloom.llm.tables import (
    document_key,
    repartition_and_sort,
    materialize,
    materialize_bucketed,
    stored_briefly,
    text_or_empty,
)
from riskloom.llm.tasks import Batches, map_batches, map_rows
from riskloom.operators.skew import hot_keys_from_counts, salted_join

MIN_LENGTH = 200
BUCKET_LIMIT = 2_000

_POSITION_MASK = np.uint64(2**24 - 1)

# Windows per excerpt after each round of splitting a skewed bucket. At 1, a bucket has one distinct excerpt.
_NARROWED_WINDOWS = (16, 1)

_LOCATION_SCHEMA = (
    "doc_key long, bucket long, start int, length int, lead int, times int"
)
_REPEAT_SCHEMA = (
    "bucket long, first_rank int, last_rank int, length int, occurrences long,"
    " innermost array<struct<rank:int,excerpt_id:binary,offset:int>>"
)


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        document_key().alias("doc_key"),
        text_or_empty().cast("binary").alias("text"),
    )


def _slice_bytes(column: str, start: Column, length: Column | int) -> Column:
    return F.substring(column, start + 1, length)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _locate_excerpts(batches: Batches, min_length: int) -> Iterator[list]:
    anchor_length = max(1, min_length // 3)
    for batch in slice_text_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        hashes = SubstringHashes(data)
        candidates = hashes.of(
            slice(len(data) - anchor_length + 1), slice(anchor_length, None)
        )
        sort_keys = candidates & ~_POSITION_MASK | np.arange(
            len(candidates), dtype=np.uint64
        )
        anchors = (
            _sliding_minimum(sort_keys, min_length - anchor_length + 1) & _POSITION_MASK
        ).view(np.int64)

        # Windows that cross a text boundary form separate runs, which are then filtered out.
        window_ends = offsets[1:] - min_length + 1
        is_boundary = np.append(change_mask(anchors), True)
        is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_ends[rows]
        rows = rows[in_bounds]
        starts = boundaries[:-1][in_bounds]
        lengths = np.diff(boundaries)[in_bounds] + min_length - 1

        # Periodic text produces runs of identical excerpts, so run-length encode them.
        run_starts = np.flatnonzero(
            change_mask(rows, lengths, hashes.of(starts, starts + lengths))
        )
        run_lengths = np.diff(run_starts, append=len(starts))
        rows = rows[run_starts]
        starts = starts[run_starts]
        lengths = lengths[run_starts]
        starts_in_doc = starts - offsets[rows] + batch["base"].to_numpy()[rows]
        anchors = anchors[starts]
        buckets = candidates[anchors].view(np.int64)
        yield [
            batch["doc_key"].take(rows),
            buckets,
            starts_in_doc,
            lengths,
            anchors - starts,
            run_lengths,
        ]


def _with_excerpt_id(excerpts: DataFrame) -> DataFrame:
    digest = F.sha2(
        F.concat(
            F.concat_ws(":", "bucket", "lead", F.lit("")).cast("binary"), "content"
        ),
        256,
    )
    return excerpts.withColumn("excerpt_id", F.unhex(F.substring(digest, 1, 32)))


def _group_by_document(locations: DataFrame) -> DataFrame:
    location_set = F.collect_set(
        F.struct("bucket", "start", "length", "lead", "times")
    ).alias("places")
    return materialize(
        locations.groupBy("doc_key").agg(location_set), "wanted-excerpts"
    )


def _find_shared_locations(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the locations of excerpts whose anchor occurs more than once, grouped by document."""
    chunk_offsets = F.sequence(
        F.lit(0), F.length("text") - min_length, F.lit(SLICE_BYTES)
    )
    chunks = (
        texts.filter(F.length("text") >= min_length)
        .withColumn("base", F.explode(chunk_offsets))
        .select(
            "doc_key",
            "base",
            _slice_bytes("text", F.col("base"), SLICE_BYTES + min_length - 1).alias(
                "text"
            ),
        )
    )
    raw_locations = map_batches(
        chunks, partial(_locate_excerpts, min_length=min_length), _LOCATION_SCHEMA
    )
    with stored_briefly(raw_locations, "anchors") as locations:
        shared_anchors = materialize(
            locations.groupBy("bucket")
            .agg(F.sum("times").alias("seen"))
            .filter("seen > 1"),
            "shared-anchors",
        )
        hot_keys = hot_keys_from_counts(shared_anchors, ["bucket"], "seen")
        return _group_by_document(
            salted_join(
                locations,
                shared_anchors.select("bucket"),
                ["bucket"],
                hot_keys=hot_keys,
            )
        )


def _extract_excerpts(
    texts: DataFrame, locations: DataFrame, min_length: int
) -> DataFrame:
    """Extract each excerpt's `content`. A row represents `times` occurrences, `period` bytes apart from `start` on."""
    excerpts = (
        texts.join(locations, "doc_key")
        .select("doc_id", "doc_key", "text", F.inline("places"))
        .withColumn("content", _slice_bytes("text", F.col("start"), F.col("length")))
        .withColumn("period", F.col("length") - min_length + 1)
        .filter(F.length("content") == F.col("length"))
    )
    return materialize(_with_excerpt_id(excerpts.drop("text", "length")), "excerpts")


def _split_into_bands(
    excerpts: DataFrame, band_size: int, min_length: int
) -> DataFrame:
    """Split excerpts into bands of `band_size` windows, by the distance from window start to anchor.

    The windows in a band share all but a few bytes, and this longer common substring is hashed into the new bucket key.
    """
    lead = F.col("lead")
    min_lead = lead - (F.length("content") - min_length)
    bands = F.sequence(min_lead - min_lead % band_size, lead, F.lit(band_size))
    band_min_lead = F.greatest("band", min_lead)
    band_max_lead = F.least(F.col("band") + band_size - 1, lead)
    common_substring = _slice_bytes(
        "content", lead - F.col("band"), min_length - band_size + 1
    )
    band_columns = {
        "bucket": F.xxhash64("bucket", "band", common_substring),
        "content": _slice_bytes(
            "content", lead - band_max_lead, band_max_lead - band_min_lead + min_length
        ),
        "start": F.col("start") + lead - band_max_lead,
        "lead": band_max_lead,
    }
    return _with_excerpt_id(
        excerpts.withColumn("band", F.explode(bands))
        .withColumns(band_columns)
        .drop("band")
    )


def _split_skewed_buckets(
    excerpts: DataFrame, min_length: int, bucket_limit: int
) -> DataFrame:
    """Split oversized buckets across tasks. Skew arises when many documents share a substring in different contexts."""
    for band_size in _NARROWED_WINDOWS:
        bucket_sizes = excerpts.groupBy("bucket").agg(
            F.count_distinct("excerpt_id").alias("size")
        )
        skewed_buckets = materialize(
            bucket_sizes.filter(F.col("size") > bucket_limit), "crowded-buckets"
        )
        if skewed_buckets.isEmpty():
            break
        joined_df = salted_join(excerpts, skewed_buckets, ["bucket"], "left")
        split_df = _split_into_bands(
            joined_df.filter(F.isnotnull("size")),
            min(band_size, min_length),
            min_length,
        )
        excerpts = (
            joined_df.filter(F.isnull("size"))
            .unionByName(materialize(split_df, "narrowed-excerpts"))
            .drop("size")
        )
    return excerpts


def _scan_buckets(
    excerpts: DataFrame, build_suffix_array: Callable, min_length: int
) -> DataFrame:
    """Deduplicate excerpts and scan each bucket's suffix array for maximal repeats."""

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            distinct_excerpts = [Excerpt(*row[1:]) for row in bucket_rows]
            if len(distinct_excerpts) > 1 or distinct_excerpts[0].copies > 1:
                for repeat in maximal_repeats(
                    build_suffix_array(distinct_excerpts, min_length), min_length
                ):
                    yield bucket, *repeat

    deduped_df = excerpts.groupBy("bucket", "excerpt_id", "lead", "content").agg(
        F.sum("times").alias("copies")
    )
    return materialize(
        map_rows(
            repartition_and_sort(deduped_df, "bucket"), scan_partition, _REPEAT_SCHEMA
        ),
        "repeats",
    )


@dataclass(frozen=True)
class Repeats:
    """The maximal repeats of a corpus.

    `groups` has one row per repeat: its interval (`bucket`, `first_rank`, `last_rank`) in the suffix
    array, its `length` and its number of `occurrences`. `excerpts` maps the suffixes back to `texts`.
    """

    texts: DataFrame
    excerpts: DataFrame
    groups: DataFrame
    min_length: int

    def _in_documents(self, per_excerpt_df: DataFrame) -> DataFrame:
        locations = self.excerpts.select(
            "excerpt_id", "doc_id", "doc_key", "start", "period", "times"
        )
        return salted_join(locations, per_excerpt_df, ["excerpt_id"])

    def _with_starts(self, suffixes: DataFrame) -> DataFrame:
        first_start = F.col("start") + F.col("offset")
        starts = F.sequence(
            first_start, first_start + (F.col("times") - 1) * F.col("period"), "period"
        )
        return self._in_documents(suffixes).withColumn("start", F.explode(starts))

    def occurrences(self) -> DataFrame:
        """Return one row per occurrence: the `repeat` struct, `length`, `occurrences`, `doc_id` and byte `start`."""
        suffixes = self.groups.select("bucket", F.inline("innermost"))
        repeat_ranks = self.groups.select(
            F.struct("bucket", "first_rank", "last_rank").alias("repeat"),
            "bucket",
            "length",
            "occurrences",
            F.explode(F.sequence("first_rank", "last_rank")).alias("rank"),
        )
        locations = self._with_starts(repeat_ranks.join(suffixes, ["bucket", "rank"]))
        return locations.select("repeat", "length", "occurrences", "doc_id", "start")

    def spans(self) -> DataFrame:
        """Return the `starts` and `ends` of the merged byte ranges covered by repeats, for each affected `doc_key`."""
        # All repeats in an excerpt include its anchor, so their union is a single contiguous range.
        excerpt_ranges = (
            self.groups.select("length", F.inline("innermost"))
            .groupBy("excerpt_id")
            .agg(
                F.min("offset").alias("first"),
                F.max(F.col("offset") + F.col("length")).alias("last"),
            )
        )
        start = F.expr("start + first")
        end = F.expr("start + (times - 1) * period + last")
        # Merge intervals: with starts and ends sorted separately, a span ends where the next start exceeds the current end.
        span_starts = F.filter(
            "lefts",
            lambda left, index: (index == 0) | (left > F.get("rights", index - 1)),
        )
        span_ends = F.filter(
            "rights",
            lambda right, index: F.coalesce(
                F.get("lefts", index + 1) > right, F.lit(True)
            ),
        )
        return (
            self._in_documents(excerpt_ranges)
            .groupBy("doc_key")
            .agg(
                F.sort_array(F.collect_list(start)).alias("lefts"),
                F.sort_array(F.collect_list(end)).alias("rights"),
            )
            .select("doc_key", span_starts.alias("starts"), span_ends.alias("ends"))
        )

    def at_full_length(self) -> "Repeats":
        """Return the repeats that are maximal in the full texts, without splitting them at excerpt boundaries.

        Such a repeat starts with a left-diverse window, whose occurrences are preceded by different bytes. Only
        suffixes that start with such a window are sorted, each truncated at the end of its repeated span. Data
        volume scales with the total length of the repeats, which is quadratic in the length of a periodic run.
        """
        heads = self._with_starts(self.groups.select(F.inline("innermost")))
        heads = (
            heads.groupBy("doc_key")
            .agg(F.collect_set("start").alias("heads"))
            .join(self.spans(), "doc_key")
        )
        head = F.col("head")
        lead = F.least("head", F.lit(1))
        span_end = F.array_min(F.filter("ends", lambda end: end > head))
        suffixes = self.texts.join(heads, "doc_key").withColumn(
            "head", F.explode("heads")
        )
        suffixes = suffixes.select(
            "doc_key",
            F.xxhash64(_slice_bytes("text", head, self.min_length)).alias("bucket"),
            _slice_bytes("text", head - lead, lead).alias("before"),
            (head - lead).alias("start"),
            (span_end - head + lead).alias("length"),
            lead.alias("lead"),
            F.lit(1).alias("times"),
        )
        suffixes = materialize(suffixes, "repeat-heads")
        is_left_diverse = (F.min("before") != F.max("before")) | (F.min("lead") == 0)
        diverse_buckets = (
            suffixes.groupBy("bucket")
            .agg(is_left_diverse.alias("diverse"))
            .filter("diverse")
        )
        excerpts = _extract_excerpts(
            self.texts,
            _group_by_document(salted_join(suffixes, diverse_buckets, ["bucket"])),
            self.min_length,
        )
        return replace(
            self,
            excerpts=excerpts,
            groups=_scan_buckets(excerpts, anchored_suffixes, self.min_length),
        )


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_limit: int = BUCKET_LIMIT
) -> Repeats:
    """Find all substrings of at least `min_length` UTF-8 bytes that occur at two or more positions.

    Occurrences may overlap and may be in the same document, but never cross a document boundary.
    `bucket_limit` caps the number of distinct excerpts a task sorts at once, and does not affect the spans.
    """
    texts = materialize_bucketed(_select_binary_texts(docs), "doc_key", "texts")
    excerpts = _extract_excerpts(
        texts, _find_shared_locations(texts, min_length), min_length
    )
    excerpts = _split_skewed_buckets(excerpts, min_length, bucket_limit)
    return Repeats(
        texts,
        excerpts,
        _scan_buckets(excerpts, sorted_suffixes, min_length),
        min_length,
    )


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, starts, ends in rows:
        starts, ends = starts or [], ends or []
        deduped_text = b"".join(
            text[start:end]
            for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
        )
        yield doc_id, len(text), list(zip(starts, ends, strict=True)), deduped_text


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Remove repeats, returning `doc_id`, `n_bytes`, the removed byte `spans` and the remaining bytes (`kept`) per row.

    All occurrences are removed, including the first and both copies of a duplicate row. `kept` is binary because
    a span can end mid-character. Null texts are treated as empty, and texts shorter than `min_length` are unchanged.
    """
    repeats = find_repeats(docs, min_length, bucket_limit)
    spans = materialize(repeats.spans(), "repeated-spans")
    joined_df = repeats.texts.join(spans, "doc_key", "left").select(
        "doc_id", "text", "starts", "ends"
    )
    return map_rows(
        joined_df,
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary",
    )
