"""Remove passages of lines that the corpus has already shown, with built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import columns_except
from roadpulse.operators.joins import join_by_size, sort_merge_join
from roadpulse.storage.scratch import materialize

_OUTPUT_COLUMNS = ("text", "n_lines", "n_removed_lines", "removed_lines")

# Rows are ordered by id, those without one last. The text's hash parts rows that share an id.
_DOCUMENT_KEY_EXPRS = (
    "nvl(bigint(doc_id), 9223372036854775807L) AS place",
    "xxhash64(text) AS version",
)
_LINES_EXPR = r"split(text, '\n')"


def deduplicate_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Cut from `text` every line of a `window` of successive lines that occurred earlier.

    Lines end at line feeds and are compared exactly. Earlier means in a document with a smaller
    `doc_id`, or further up in the same one. Windows overlap, so a longer passage goes whole, and
    of one line repeated more than `window` times in a row only the first stays. Windows of nothing
    but blank lines are never cut.

    Every row stays and gains `n_lines`, `n_removed_lines` and `removed_lines`, the merged ranges of
    line numbers (from 0, end exclusive); these replace columns of the same names. A null text stays
    null and has no lines, a text of fewer lines than a window is unchanged, and one that loses all
    its lines becomes empty. Rows equal in id and text count as one document and get the same cuts.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    cuts = materialize(
        _merge_line_ranges(_find_duplicate_windows(docs, window), window), "cuts"
    )
    others = F.struct(*columns_except(docs, _OUTPUT_COLUMNS)).alias("others")
    placed = docs.select(
        others, F.col("text").cast("string"), *map(F.expr, _DOCUMENT_KEY_EXPRS)
    )
    joined = join_by_size(placed, cuts, ["place", "version"], "left").selectExpr(
        "others", "text", "nvl(ranges, array()) AS ranges", f"{_LINES_EXPR} AS lines"
    )
    covered = "flatten(transform(ranges, r -> sequence(r.start, r.end - 1)))"
    kept = f"transform(array_except(sequence(0, size(lines) - 1), {covered}), i -> lines[i])"
    return joined.selectExpr(
        "others.*",
        rf"if(size(ranges) = 0, text, array_join({kept}, '\n')) AS text",
        "bigint(nvl(array_size(lines), 0)) AS n_lines",
        "aggregate(ranges, 0L, (total, r) -> total + r.end - r.start) AS n_removed_lines",
        "ranges AS removed_lines",
    )


def _find_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Every occurrence of a window but its first. Only 128-bit hashes are shuffled."""
    blank = r"btrim(line, ' \t\r\u000B\u000C') = ''"
    marks = f"transform({_LINES_EXPR}, line -> struct(xxhash64(line) AS hash, {blank} AS blank))"
    # The generator makes sure that the marks are computed once per text, not once per use.
    marked = docs.selectExpr(
        *_DOCUMENT_KEY_EXPRS, f"explode_outer(array({marks})) AS marks"
    )
    members = [f"marks[start + {offset}]" for offset in range(window)]
    hashes = ", ".join(f"{member}.hash" for member in members)
    windows = (
        marked.filter(f"size(marks) >= {window}")
        .selectExpr(
            "place",
            "version",
            f"""inline(transform(sequence(0, size(marks) - {window}), start -> named_struct(
                'start', start,
                'high', xxhash64({hashes}),
                'low', xxhash64(1, {hashes}),
                'blank', {" AND ".join(f"{member}.blank" for member in members)})))""",
        )
        .filter("NOT blank")
    )
    occurrence = F.struct("place", "version", "start")
    repeated = (
        windows.groupBy("high", "low")
        .agg(F.min(occurrence).alias("earliest"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return sort_merge_join(windows, repeated, ["high", "low"]).filter(
        occurrence > F.col("earliest")
    )


def _merge_line_ranges(later: DataFrame, window: int) -> DataFrame:
    """Per document, the ranges of lines that its overlapping or touching windows cover."""
    starts = later.groupBy("place", "version").agg(
        F.sort_array(F.collect_set("start")).alias("at")
    )
    opening = f"filter(at, (start, i) -> nvl(start > get(at, i - 1) + {window}, true))"
    closing = f"filter(at, (start, i) -> nvl(get(at, i + 1) > start + {window}, true))"
    as_range = f"named_struct('start', first, 'end', last + {window})"
    return starts.selectExpr(
        "place",
        "version",
        f"zip_with({opening}, {closing}, (first, last) -> {as_range}) AS ranges",
    )
