"""Deduplicate runs of lines across the corpus using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in each window as a
fingerprint. Any run that meets the minimum length contains a window, so all its copies select the
same line. Only positions with a repeated fingerprint are extended and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.documents import document_key, join_findings, text, unpack_rows
from kerbline.llm.steps import Store, materialize, workspace

_WHITESPACE_CHARS = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove duplicate runs of lines, adding the original count `n_lines` and `removed_lines`.

    A line is removed if it belongs to a run of at least `min_lines` lines or `min_chars` characters
    that also starts at an earlier position, ordered by `doc_id` and then line number. Lines are
    trimmed and compared by 64-bit hash. Blank lines are ignored for matching and preserved.

    `removed_lines` is zero-based. Null and empty texts are unchanged. Null ids sort first. Rows
    with the same id and text are treated as one document and get the same result. The new columns
    overwrite any with the same name.
    """
    rows = _remove_lines(docs, _find_repeated_lines(docs, min_lines, min_chars))
    return unpack_rows(
        rows, {name: F.col(name) for name in ("text", "n_lines", "removed_lines")}
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove duplicate runs of lines without adding columns, and drop documents that become blank.

    If an `n_chars` column exists, it is recomputed for rows whose text changed.
    """
    is_changed = F.size("removed_lines") > 0
    rows = _remove_lines(docs, _find_repeated_lines(docs, min_lines, min_chars))
    results = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        results["n_chars"] = F.when(is_changed, length).otherwise(F.col("row.n_chars"))
    return unpack_rows(
        rows.filter(~is_changed | F.col("text").rlike(f"[^\n{_WHITESPACE_CHARS}]")),
        results,
    )


def _find_repeated_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the line numbers to remove (`removed`) for each affected document `key`."""
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    with workspace(docs.sparkSession, "line-dedup") as store:
        lines = store(docs.select(document_key(), _hashed_lines().alias("lines")))
        positions = _find_repeated_fingerprints(
            _select_fingerprints(lines, min_lines, min_chars), store
        )
        runs = store(_extend_runs(lines.join(positions, "key"), min_lines, min_chars))
        return materialize(_find_duplicate_run_lines(runs, store), "repeated-lines")


def _hashed_lines() -> Column:
    """Return the `number`, `hash` and length (`chars`) of each non-blank line."""

    def to_line_struct(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )

    trimmed = F.transform(
        F.split(text(), "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))
    )
    return F.filter(
        F.transform(trimmed, to_line_struct), lambda line: line["chars"] > 0
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator so that Spark does not re-evaluate it inside a lambda."""
    return F.explode(F.array(value))


def _meets_min_length(run: Column, min_lines: int, min_chars: int) -> Column:
    n_chars = F.aggregate(run, F.lit(0), lambda total, line: total + line["chars"])
    return (F.size(run) >= min_lines) | (n_chars >= min_chars)


def _select_fingerprints(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the `position` and hash of each line that has the minimum hash in some window.

    Each line starts one window: the shortest run from that line that meets the minimum length.
    """

    def find_window_minimum(_: Column, index: Column) -> Column:
        sizes = F.sequence(F.lit(1), F.lit(min_lines))
        runs = F.transform(sizes, lambda size: F.slice("lines", index + 1, size))
        window = F.get(
            F.filter(runs, lambda run: _meets_min_length(run, min_lines, min_chars)), 0
        )

        def to_fingerprint(line: Column, offset: Column) -> Column:
            return F.struct(
                line["hash"].alias("fingerprint"), (index + offset).alias("position")
            )

        return F.array_min(F.transform(window, to_fingerprint))

    def is_new_minimum(minimum: Column, index: Column) -> Column:
        return minimum.isNotNull() & ~minimum.eqNullSafe(F.get("minima", index - 1))

    minima = _evaluate_once(F.transform("lines", find_window_minimum)).alias("minima")
    return lines.select("key", minima).select(
        "key", F.inline(F.filter("minima", is_new_minimum))
    )


def _find_repeated_fingerprints(fingerprints: DataFrame, store: Store) -> DataFrame:
    """Collect each document's `positions` whose fingerprint occurs more than once in the corpus."""
    fingerprints = store(fingerprints)
    repeated = store(
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    return (
        fingerprints.join(repeated, "fingerprint", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("position").alias("positions"))
    )


def _extend_runs(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Extend each position in both directions into runs that meet the minimum length.

    Runs never need to exceed `min_lines`, since a longer match is covered by overlapping runs.
    """

    def build_runs(size: int) -> Column:
        start_ranges = F.transform(
            "positions", lambda position: F.sequence(position - size + 1, position)
        )
        starts = F.filter(
            F.array_distinct(F.flatten(start_ranges)),
            lambda start: start.between(0, F.size("lines") - size),
        )
        return F.transform(starts, lambda start: F.slice("lines", start + 1, size))

    runs = F.concat(*(build_runs(size) for size in range(1, min_lines + 1)))
    return (
        lines.select("key", F.explode(runs).alias("run"))
        .filter(_meets_min_length(F.col("run"), min_lines, min_chars))
        .select(
            F.struct("key", F.col("run")[0]["number"].alias("line")).alias("place"),
            F.col("run.hash").alias("hashes"),
            F.col("run.number").alias("numbers"),
        )
    )


def _find_duplicate_run_lines(runs: DataFrame, store: Store) -> DataFrame:
    """Find duplicate lines by comparing runs to their first occurrence, avoiding a pairwise join."""
    first_occurrences = store(
        runs.groupBy("hashes")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        runs.join(first_occurrences, "hashes")
        .filter(F.col("place") > F.col("first_place"))
        .select("place.key", F.explode("numbers").alias("number"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("number")).alias("removed"))
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    original_text = F.col("row.text").cast("string")
    rows = join_findings(docs, removals).withColumn(
        "lines", _evaluate_once(F.split(original_text, "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return rows.select(
        "row",
        F.when(F.col("removed").isNull(), original_text)
        .otherwise(deduped_text)
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce("removed", F.array()).alias("removed_lines"),
    )
