"""Incrementally scan all text versions for secrets, once per distinct content and rule version.

The ledger is a directory of runs. Each run appends one row per scanned blob: the SHA-256 of the
content, the rule versions applied, and the match offsets. The secrets themselves are never stored.
When too many runs accumulate, compaction merges them into a new run that marks them as superseded.
"""

import hashlib
import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_sort,
    broadcast,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from leasecast.llm.expressions import (
    bind_once,
    array_or_empty,
    prefix_sums,
    text_or_empty,
)
from leasecast.llm.joins import attach
from leasecast.llm.tables import materialize, scratch_workspace
from leasecast.operators.joins import fits_broadcast
from leasecast.runtime import new_scratch_path, create_local_df
from leasecast.sources.folders import (
    iter_complete_runs,
    read_completion_note,
    create_run,
)

# A scan compacts the ledger once it has more than this many live runs.
MAX_LIVE_RUNS = 32

_ENTRY_SCHEMA = (
    "blob_id string, rule_versions array<bigint>, "
    "findings array<struct<rule_version: bigint, start: int, end: int>>"
)


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of secret as leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is dropped if its capture ``group`` has
    fewer than ``min_chars`` characters.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule's fields, so that any change triggers a rescan of all blobs."""
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], "big", signed=True)


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_chars=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus private key headers, JSON Web Tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)@", min_chars=6, group=1),
)


def find_secrets(
    versions_df: DataFrame, ledger_dir: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``blob_id`` and ``secrets`` to rows with a ``text``, such as all revisions of all paths.

    ``secrets`` lists the ``(kind, start, end)`` of each full match, sorted by start and then by the
    order of ``rules``. Offsets are zero-based, end-exclusive and measured in code points. A null
    text is treated as empty and has no secrets. Scans already recorded in the ledger at
    ``ledger_dir`` are skipped; by default a new ledger is created.
    """
    spark = versions_df.sparkSession
    ledger_dir = ledger_dir or new_scratch_path(spark)
    update_ledger(versions_df, ledger_dir, rules)
    if len(_list_live_runs(spark, ledger_dir)) > MAX_LIVE_RUNS:
        compact_ledger(spark, ledger_dir)
    return attach(
        versions_df.withColumn("blob_id", _blob_id()),
        {"blob_id": col("blob_id")},
        materialize(_current_findings(read_ledger(spark, ledger_dir), rules)),
        lambda matched: {"secrets": array_or_empty(matched.secrets)},
    )


def update_ledger(
    versions_df: DataFrame, ledger_dir: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Scan the (blob, rule version) pairs missing from the ledger and return the new entries.

    The update is atomic: an interrupted run adds nothing to the ledger.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    spark = versions_df.sparkSession
    blobs_df = versions_df.select(
        _blob_id().alias("blob_id"), text_or_empty().alias("text")
    )
    with scratch_workspace(spark) as store, create_run(spark, ledger_dir) as run_dir:
        unscanned_df = store(
            _find_unscanned_blobs(blobs_df, read_ledger(spark, ledger_dir), rules)
        )
        # Duplicates are dropped map-side before their text is shuffled. If few blobs are new, a
        # broadcast join also filters out already scanned texts before the shuffle.
        if fits_broadcast(spark, unscanned_df.count() * (128 + 8 * len(rules))):
            pending_df = blobs_df.join(
                broadcast(unscanned_df), "blob_id"
            ).dropDuplicates(["blob_id"])
        else:
            pending_df = blobs_df.dropDuplicates(["blob_id"]).join(
                unscanned_df, "blob_id"
            )
        rule_findings = (
            array_or_empty(
                when(
                    array_contains("rule_versions", rule.version),
                    _find_rule_matches(rule),
                )
            )
            for rule in rules
        )
        entries_df = pending_df.select(
            "blob_id", "rule_versions", concat(*rule_findings).alias("findings")
        )
        return materialize(entries_df, f"{run_dir}/entries")


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the entries of all completed runs that have not been superseded."""
    return _read_entries(spark, _list_live_runs(spark, ledger_dir))


def compact_ledger(spark: SparkSession, ledger_dir: str) -> None:
    """Compact the ledger's runs into a single run with one row per blob.

    Nothing is deleted, so concurrent readers are unaffected. A scan that completes during
    compaction is not marked as superseded and remains live.
    """
    run_dirs = list(iter_complete_runs(spark, ledger_dir))
    entries_by_blob = _read_entries(
        spark, _exclude_superseded_runs(spark, run_dirs)
    ).groupBy("blob_id")
    merged_df = entries_by_blob.agg(
        *(
            array_distinct(flatten(collect_set(name))).alias(name)
            for name in ("rule_versions", "findings")
        )
    )
    with create_run(
        spark, ledger_dir, note=" ".join(map(posixpath.basename, run_dirs))
    ) as run_dir:
        materialize(merged_df, f"{run_dir}/entries")


def _list_live_runs(spark: SparkSession, ledger_dir: str) -> list[str]:
    return _exclude_superseded_runs(spark, iter_complete_runs(spark, ledger_dir))


def _exclude_superseded_runs(
    spark: SparkSession, runs_newest_first: Iterable[str]
) -> list[str]:
    """Return the runs that are not listed in the completion note of a newer live run."""
    live_runs, superseded = [], set()
    for run_dir in runs_newest_first:
        if posixpath.basename(run_dir) not in superseded:
            live_runs.append(run_dir)
            superseded.update(read_completion_note(spark, run_dir).split())
    return live_runs


def _read_entries(spark: SparkSession, run_dirs: Sequence[str]) -> DataFrame:
    if not run_dirs:
        return create_local_df(spark, [], _ENTRY_SCHEMA)
    return spark.read.schema(_ENTRY_SCHEMA).parquet(
        *(f"{run_dir}/entries" for run_dir in run_dirs)
    )


def _blob_id() -> Column:
    return sha2(text_or_empty(), 256)


def _rule_versions_array(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<bigint>")


def _find_unscanned_blobs(
    blobs_df: DataFrame, ledger_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that still need scanning, each with its missing rule versions."""
    scanned_df = ledger_df.groupBy("blob_id").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    missing = array_except(_rule_versions_array(rules), array_or_empty(col("seen")))
    joined_df = (
        blobs_df.select("blob_id").distinct().join(scanned_df, "blob_id", "left")
    )
    return joined_df.filter(size(missing) > 0).select(
        "blob_id", missing.alias("rule_versions")
    )


def _find_rule_matches(rule: Rule) -> Column:
    """Return a rule's findings in ``text``, or null if the pattern does not match.

    Offsets are computed as prefix sums of the lengths of the matches and the gaps before them.
    """
    text, pattern = col("text"), lit(rule.pattern)

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            prefix_sums(lengths),
            lambda match, end: struct(
                lit(rule.version).cast("bigint").alias("rule_version"),
                (end - length(match)).alias("start"),
                end.alias("end"),
            ),
        )
        captures = regexp_extract_all(text, pattern, rule.group)
        valid_spans = zip_with(
            spans,
            captures,
            lambda span, capture: when(length(capture) >= rule.min_chars, span),
        )
        return when(size(matches) > 0, array_compact(valid_spans))

    return bind_once(regexp_extract_all(text, pattern, 0), compute_spans)


def _current_findings(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the sorted findings of each blob that has any, ignoring outdated rule versions."""
    rule_index = array_position(_rule_versions_array(rules), col("rule_version")) - 1
    kinds = lit([rule.kind for rule in rules])
    spans = array_sort(collect_set(struct("start", rule_index.alias("rule_no"), "end")))
    labelled_spans = transform(
        spans,
        lambda span: struct(
            kinds[span.rule_no].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    current_df = ledger_df.select("blob_id", inline("findings")).filter(rule_index >= 0)
    return current_df.groupBy("blob_id").agg(labelled_spans.alias("secrets"))
