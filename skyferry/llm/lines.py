"""Removal of repeated runs of lines, by winnowing over line hashes. Everything is a built-in expression.

A *window* is a shortest run of lines that starts or ends at some line and has the guaranteed length.

1. Of every window that holds no other, the least hash is chosen as a fingerprint. Equal runs choose alike, so a run
   of the guaranteed length cannot be missed. A line of that length is always chosen, and of short lines only a few.
2. Positions are joined with the fingerprints that occur more than once.
3. Each match is extended backwards and forwards, to every window that holds it. Positions whose extensions agree form
   a class, so they are never paired with each other.
4. All of a class but its first are deleted. Overlapping extensions add up to the whole repeated run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from skyferry.llm.frames import MAX_ID, PassthroughColumns, salted_join
from skyferry.operators.relational import aggregate, add_columns_without_inlining
from skyferry.sources.scratch import materialize

# A hash of the text tells apart different rows under one id.
_DOCUMENT_KEY = ["document", "edition"]


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int | None = None,
    gram: int = 1,
    *,
    min_words: int = 1,
    min_copies: int | None = None,
) -> DataFrame:
    """Delete every run of lines of ``min_words`` or more that a smaller ``doc_id``, or the same text further up, has.

    A text of fewer words is one window, and goes if it repeats an earlier text. With ``min_lines``, runs are measured
    in lines instead, and shorter texts stay whole. With ``min_copies``, a line that occurs so often in all rows
    together stays only where it comes first, however short it is.

    Lines end at line feeds and are compared by 64-bit hashes, without the spaces, tabs and carriage returns around
    them; these also separate words. Blank lines do not count, and go only if they lie inside a deleted run. Within one
    text, the earlier occurrence must end before the later begins. Runs are judged on the input, not on what is left.
    ``gram`` is the number of lines in a fingerprint; it does not change the result.

    Every row is returned with its other columns, the ``text`` that is left, ``n_lines`` before and the numbers of the
    ``removed_lines``, from 0. These replace columns of the same name. A null text stays null and has no lines. Texts
    of any length are taken whole. Rows equal in id and text are one document and get the same result; different texts
    under one id are ordered by their hash, and rows without an id come last. An empty table gives an empty result.
    """
    if not 1 <= gram <= (min_lines or 1):
        raise ValueError(
            "A fingerprint has at least one line and at most min_lines, or just one without min_lines"
        )
    if min_words < 1 or min_words > 1 and min_lines is not None:
        raise ValueError(
            "Give the least length of a run as a positive number of either lines or words"
        )
    in_words = min_lines is None
    length = min_lines or min_words
    carried = PassthroughColumns(documents)
    rows = documents.select(
        *carried.hidden(),
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("document"),
        xxhash64("text").alias("edition"),
        "text",
    )
    hashed = materialize(_hash_lines(rows, length if in_words else 1))
    positions = materialize(
        _fingerprints(_with_window_bounds(hashed, length, in_words), length, gram)
    )
    repeats = _extend_matches(
        _filter_repeated_keys(positions, "fingerprint", 2), bridging=in_words
    )
    if min_copies is not None:
        short = hashed.selectExpr(*_DOCUMENT_KEY, "inline(lines)").where(
            col("weight") < length
        )
        alone = short.selectExpr(
            *_DOCUMENT_KEY,
            "hash AS content",
            "number AS first_line",
            "number AS last_line",
        )
        repeats = repeats.unionByName(
            _filter_repeated_keys(alone, "content", min_copies)
        )

    joined = rows.join(
        _find_lines_to_remove(materialize(repeats)), _DOCUMENT_KEY, "left"
    )
    lines = add_columns_without_inlining(joined, r"split(text, '\n') AS lines")
    kept = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    return lines.withColumns(
        {
            "text": expr(rf"if(removed_lines IS NULL, text, array_join({kept}, '\n'))"),
            "n_lines": expr("bigint(coalesce(array_size(lines), 0))"),
            "removed_lines": expr("coalesce(removed_lines, array())"),
        }
    ).select(*carried.restored("text", "n_lines", "removed_lines"))


def _hash_lines(texts: DataFrame, most_words: int) -> DataFrame:
    """Each document's ``lines`` that are not blank: their number, hash and, up to a limit, words as ``weight``."""
    trimmed = r"transform(split(text, '\n'), line -> btrim(line, ' \t\r'))"
    weight = rf"if(line = '', 0, size(split(line, '[ \t\r]+', {most_words})))"
    described = f"transform({trimmed}, (line, n) -> struct(n AS number, xxhash64(line) AS hash, {weight} AS weight))"
    return texts.selectExpr(
        *_DOCUMENT_KEY, f"filter({described}, line -> line.weight > 0) AS lines"
    )


def _with_window_bounds(
    hashed: DataFrame, length: int, whole_if_short: bool
) -> DataFrame:
    """Tell of each line how many lines ``ahead`` its window ends, and how many ``behind`` the one up to it starts.

    ``owners`` has the line of each unit of weight, and ``starts`` the first unit of each line.
    """
    units = "flatten(transform(lines, (line, at) -> array_repeat(at, line.weight))) AS owners"
    starts = "filter(sequence(0, size(owners) - 1), unit -> unit = 0 OR owners[unit] != owners[unit - 1]) AS starts"
    span = f"least({length}, size(owners))" if whole_if_short else length
    windowed = f"""transform(lines, (line, at) -> struct(line.number, line.hash,
        get(owners, starts[at] + {span} - 1) - at AS ahead,
        at - get(owners, starts[at] + line.weight - {span}) AS behind)) AS windowed"""
    return add_columns_without_inlining(
        add_columns_without_inlining(
            add_columns_without_inlining(hashed.where("size(lines) > 0"), units), starts
        ),
        windowed,
    )


def _fingerprints(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """One row per chosen position: its ``fingerprint``, the lines ``around`` it, and its place there as ``centre``."""
    hashes = f"transform(lines, (line, at) -> struct(xxhash64(slice(lines, at + 1, {gram}).hash) AS hash, at)) AS grams"
    least = f"array_min(slice(grams, at + 1, line.ahead + {2 - gram})).at"
    chosen = f"transform(windowed, (line, at) -> if(windowed[at + line.ahead].behind = line.ahead, {least}, NULL))"
    first = f"owners[greatest(starts[at] - {length - 1}, 0)]"
    last = f"owners[least(starts[at] + lines[at].weight + {length - 2}, size(owners) - 1)] + 1"
    position = f"""struct(grams[at].hash AS fingerprint, at - {first} AS centre,
                          slice(windowed, {first} + 1, {last} - {first} + 1) AS around)"""
    return add_columns_without_inlining(texts, hashes).selectExpr(
        *_DOCUMENT_KEY,
        f"inline(transform(array_distinct(array_compact({chosen})), at -> {position}))",
    )


def _filter_repeated_keys(rows: DataFrame, key: str, least: int) -> DataFrame:
    keys = (
        aggregate(rows, [key], "count(*) AS holders")
        .where(col("holders") >= least)
        .drop("holders")
    )
    return salted_join(rows, keys, [key], _DOCUMENT_KEY)


def _extend_matches(matches: DataFrame, bridging: bool) -> DataFrame:
    """The content, first_line and last_line of every window that holds a match.

    Two windows of one run may share no line. ``bridging`` adds each with one line more, for the blank lines between.
    """
    forwards = (
        "transform(around, (line, at) -> struct(at AS low, at + line.ahead AS high))"
    )
    backwards = (
        "transform(around, (line, at) -> struct(at - line.behind AS low, at AS high))"
    )
    holding = f"array_distinct(filter({forwards} || {backwards}, it -> it.low <= centre AND centre <= it.high))"
    windows = matches.selectExpr(*_DOCUMENT_KEY, "around", f"inline({holding})")
    if bridging:
        windows = windows.selectExpr(
            "* EXCEPT (high)", "explode(array(high, high + 1)) AS high"
        )
    return windows.where("high < size(around)").selectExpr(
        *_DOCUMENT_KEY,
        "xxhash64(slice(around.hash, low + 1, high - low + 1)) AS content",
        "around[low].number AS first_line",
        "around[high].number AS last_line",
    )


def _find_lines_to_remove(repeats: DataFrame) -> DataFrame:
    """Per document, the ``removed_lines``: those of every repeat that is not the first of its class."""
    first = "min(struct(document, edition, last_line)) AS first"
    classes = aggregate(repeats, ["content"], first, "count(*) AS holders").where(
        "holders > 1"
    )
    later = salted_join(repeats, classes, ["content"], _DOCUMENT_KEY).where(
        "first < struct(document, edition, first_line AS last_line)"
    )
    numbers = "flatten(collect_set(sequence(first_line, last_line)))"
    return aggregate(
        later, _DOCUMENT_KEY, f"sort_array(array_distinct({numbers})) AS removed_lines"
    )
