"""Exact Jaccard similarity self-join on document word shingles, using adaptive prefix filtering.

The filter follows Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012); see ``select_prefixes``.

1. Deduplicate identical texts, keeping the document with the smallest id as their *representative*.
2. Count shingles across all representatives, then select each one's prefix and required number of prefix matches.
3. Group candidates into *cells*. For rare tokens, matches are counted on ids alone, and only pairs with enough
   matches are added to a cell. Documents containing a frequent token are added to its cell without generating pairs.
4. Split cells into *tiles* of bounded size and count matches within each tile using only the prefixes. Texts are
   joined back for verification only for documents that have enough matches with another document.

Connected components need only a subset of the links. The parts of a large cell are first compared along the edges of
a tree, which connects a near-duplicate cluster at linear cost. Only documents still outside the cell's largest
component are then compared with all others.
"""

from fractions import Fraction
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least

from skyferry.llm.blocks import BLOCK_BYTES, ROW_BYTES, Layout, map_blocks
from skyferry.llm.frames import (
    PassthroughColumns,
    select_id_and_text,
    size_aware_join,
    salted_join,
)
from skyferry.llm.polls import read_corpus_counts, count_repeated_keys
from skyferry.llm.prefixes import (
    Similarity,
    select_prefixes,
    candidate_mask,
    find_tile_links,
)
from skyferry.operators.components import connected_components
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import aggregate, union_all
from skyferry.sources.scratch import materialize

_SHINGLE_SET_SCHEMA = (
    "doc_id long, digest binary, n_shingles long, n_recurring long, matches int, n_rare int, prefix array<long>, "
    "text string"
)

# Fixed overhead added to each document's shingle count, which also bounds the number of documents in a part.
_DOCUMENT_WEIGHT = 500
_TREE_FAN_OUT = 16


class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A document's set contains its distinct
    n-grams of ``shingle_words`` words, compared by 64-bit hash; a shorter document is a single shingle. A null or
    blank text has an empty set and is never linked, even to its duplicates. Texts are never truncated.

    Rows with a null ``doc_id`` cannot be referenced by a link and are dropped. Rows are deduplicated by id and text.
    Different texts with the same id each get a row and share their links. Other columns are ignored, and empty input
    produces empty results.

    The remaining arguments only tune how the work is distributed. ``max_matches`` caps the matches a prefix can
    require, ``rare_holders`` is the maximum document frequency of a rare token, ``part_shingles`` is the number of
    shingles per part (half a tile), and ``block_bytes`` is the text size per block.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        *,
        max_matches: int = 8,
        rare_holders: int = 32,
        part_shingles: int = 300_000,
        block_bytes: int = BLOCK_BYTES,
    ):
        if shingle_words < 1 or max_matches < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words and max_matches must be positive, and threshold above 0 and at most 1"
            )
        self._similarity = Similarity(
            shingle_words, Fraction(threshold).limit_denominator(10**6)
        )
        self._max_matches = max_matches
        self._rare_holders = rare_holders
        self._part_shingles = part_shingles
        self._block_bytes = block_bytes
        self._texts = (
            select_id_and_text(documents)
            .where("doc_id IS NOT NULL")
            .selectExpr("doc_id", "coalesce(text, '') AS text")
            .selectExpr("doc_id", "unhex(sha2(text, 256)) AS digest", "text")
        )

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles and ``component_id``, the smallest id in the document's connected component."""
        labelled = self._with_label(self._sets, self._roots()).select(
            "digest", "n_shingles", "label"
        )
        return self._per_document(labelled, "component_id")

    def members(self) -> DataFrame:
        """Return doc_id, n_shingles and the ``representative`` id used for the document in ``links``."""
        return self._per_document(
            self._sets.selectExpr("digest", "n_shingles", "doc_id AS label"),
            "representative",
        )

    def links(self) -> DataFrame:
        """Return every linked pair of representatives ``a`` < ``b`` with its ``jaccard`` similarity.

        Unlike ``components``, the output size and cost are quadratic in the size of a near-duplicate cluster.
        """
        cells = self._in_parts.withColumns(
            {"open_parts": col("parts"), "label": col("doc_id")}
        )
        return self._compare(
            cells, _tiles_with_open_parts(), every_link=True
        ).distinct()

    @cached_property
    def _digests(self) -> DataFrame:
        return materialize(
            self._texts.selectExpr(
                "doc_id", "digest", f"octet_length(text) + {ROW_BYTES}L AS bytes"
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """One row per representative. The text is null if the document cannot be linked."""
        similarity = self._similarity
        max_matches = self._max_matches
        max_rare_freq = self._rare_holders
        corpus_bytes = self._digests.agg(F.sum("bytes")).first()[0] or 0
        layout = Layout.of(self._texts.sparkSession, corpus_bytes, self._block_bytes)
        # Rows with a null text mark the representatives. Adding them by union avoids shuffling the texts twice.
        markers = aggregate(self._digests, ["digest"], "min(doc_id) AS doc_id")
        texts = union_all(self._texts, markers).select("*", layout.block_of("doc_id"))

        def extract_tokens(rows):
            return layout.keys(
                similarity.shingle_sets(_select_representatives(rows)["text"])[0]
            )

        def compute_prefixes(_, rows, counts):
            rows = _select_representatives(rows)
            hashes, bounds = similarity.shingle_sets(rows["text"])
            keys = layout.keys(hashes)
            prefixes = select_prefixes(
                keys,
                read_corpus_counts(keys, counts),
                bounds,
                similarity,
                max_matches,
                max_rare_freq,
            )
            text = pc.if_else(pc.greater(prefixes["matches"], 0), rows["text"], None)
            return pa.table(
                {
                    "doc_id": rows["doc_id"],
                    "digest": rows["digest"],
                    **prefixes,
                    "text": text,
                }
            )

        return materialize(
            map_blocks(
                texts,
                count_repeated_keys(texts, layout, extract_tokens),
                compute_prefixes,
                _SHINGLE_SET_SCHEMA,
            )
        )

    @property
    def _linkable(self) -> DataFrame:
        return self._sets.where("matches > 0").withColumn(
            "weight", col("n_shingles") + _DOCUMENT_WEIGHT
        )

    def _matched_on_rare_tokens(self) -> DataFrame:
        """Return ``_cells`` entries for both documents of each pair that shares enough rare tokens."""
        postings = self._linkable.selectExpr(
            "struct(doc_id, n_shingles, n_recurring, matches) AS holder",
            "explode(slice(prefix, 1, n_rare)) AS token",
        )
        posting_lists = aggregate(
            postings.repartition("token"),
            ["token"],
            "sort_array(collect_list(holder)) AS holders",
        )
        # Near-duplicates share most tokens, so merge identical posting lists before generating pairs.
        pairs = (
            aggregate(
                posting_lists.where("size(holders) > 1"),
                ["holders"],
                "count(*) AS tokens",
            )
            .selectExpr("*", "posexplode(holders) AS (place, a)")
            .selectExpr(
                "holders[0].doc_id AS cell",
                "tokens",
                "a",
                "explode(slice(holders, place + 2, size(holders))) AS b",
            )
        )
        max_overlap = least("a.n_recurring", "b.n_recurring")
        candidates = pairs.where(
            self._similarity.reached(
                max_overlap, col("a.n_shingles"), col("b.n_shingles")
            )
        )
        return (
            aggregate(
                candidates, ["a", "b"], "sum(tokens) AS shared", "min(cell) AS cell"
            )
            .where("shared >= least(a.matches, b.matches)")
            .selectExpr("cell", "inline(array(a, b))")
            .selectExpr(
                "cell",
                "doc_id",
                f"n_shingles + {_DOCUMENT_WEIGHT} AS weight",
                "0 AS skipped",
            )
        )

    def _gathered_on_frequent_tokens(self) -> DataFrame:
        """Return ``_cells`` entries for the documents of each frequent token that occurs in at least two prefixes.

        The cell is keyed by the document with the longest prefix, so a cluster's tokens mostly map to the same cell.
        """
        postings = self._linkable.selectExpr(
            "doc_id",
            "weight",
            "size(prefix) AS length",
            "slice(prefix, n_rare + 1, size(prefix)) AS tokens",
        ).selectExpr(
            "doc_id", "weight", "length", "posexplode(tokens) AS (skipped, token)"
        )
        cells = aggregate(
            postings,
            ["token"],
            "max(struct(length, doc_id)).doc_id AS cell",
            "count(*) AS holders",
        )
        return salted_join(
            postings, cells.where("holders > 1"), ["token"], ["doc_id"]
        ).select("cell", "doc_id", "weight", "skipped")

    @cached_property
    def _cells(self) -> DataFrame:
        """Cell assignments with columns cell, doc_id, weight and skipped.

        ``skipped`` counts the frequent prefix tokens before the first one that maps to the cell.
        """
        entries = union_all(
            self._matched_on_rare_tokens(), self._gathered_on_frequent_tokens()
        )
        return materialize(
            aggregate(entries, ["cell", "doc_id", "weight"], "min(skipped) AS skipped")
        )

    @cached_property
    def _large_cells(self) -> Lookup:
        part_counts = aggregate(
            self._cells, ["cell"], f"{self._parts('sum(weight)')} AS parts"
        )
        return Lookup.of(
            part_counts.where("parts > 1"), "coalesce(max(parts), 1) AS most_parts"
        )

    @property
    def _in_parts(self) -> DataFrame:
        """The ``_cells`` entries with the cell's number of ``parts`` and the document's hash-assigned ``part``."""
        cells = join_lookup(self._cells, self._large_cells, ["cell"], "left").fillna(
            {"parts": 1}
        )
        return cells.selectExpr("*", "int(pmod(xxhash64(cell, doc_id), parts)) AS part")

    def _parts(self, weight_expr: str) -> str:
        return f"int(ceil(({weight_expr}) / {self._part_shingles}))"

    def _roots(self) -> DataFrame:
        """Map each non-root representative (``node``) to the smallest id in its component (``root``)."""
        links = self._compare(
            self._in_parts.withColumn("label", col("doc_id")), _tiles_along_tree()
        )
        roots = connected_components(links)
        if self._large_cells.measures["most_parts"] <= 2:
            return roots

        labelled = materialize(
            self._with_label(
                self._in_parts.where("parts > 2").drop("parts", "part"), roots
            )
        )
        cell_stats = aggregate(
            aggregate(labelled, ["cell", "label"], "sum(weight) AS weight"),
            ["cell"],
            "max(struct(weight, label)).label AS main",
            f"{self._parts('max(weight)')} AS main_parts",
            f"{self._parts('sum(weight) - max(weight)')} AS open_parts",
        )
        unresolved_cells = Lookup.of(cell_stats.where("open_parts > 0"))
        if not unresolved_cells.row_count:
            return roots
        cells = join_lookup(labelled, unresolved_cells, ["cell"]).selectExpr(
            "*",
            "open_parts + main_parts AS parts",
            "int(if(label = main, open_parts + pmod(xxhash64(doc_id), main_parts), pmod(xxhash64(doc_id), open_parts)))"
            " AS part",
        )
        new_links = Lookup.of(self._compare(cells, _tiles_with_open_parts()))
        if not new_links.row_count:
            return roots
        return connected_components(
            union_all(new_links.rows, roots.selectExpr("node AS a", "root AS b"))
        )

    def _compare(
        self, cells: DataFrame, tiles: Column, every_link: bool = False
    ) -> DataFrame:
        """Find the links within each tile of the given cells."""
        similarity = self._similarity
        texts = self._linkable.select(
            "doc_id", "n_recurring", "matches", "prefix", "text"
        )
        candidates = self._candidates(cells, tiles).join(texts.hint("merge"), "doc_id")
        return candidates.groupBy("cell", "tile").applyInArrow(
            lambda tile: find_tile_links(tile, similarity, every_link),
            "a long, b long, jaccard double",
        )

    def _candidates(self, cells: DataFrame, tiles: Column) -> DataFrame:
        """Return cell, tile, doc_id and label for the documents that pass the prefix filter within each tile.

        A pair only has to be found in the cell of its first shared frequent token. Earlier frequent tokens cannot
        match, so they are dropped. The remaining tokens are shuffled as 32-bit hashes, whose collisions can only add
        false positives.
        """
        similarity = self._similarity
        metadata_cols = ["doc_id", "n_shingles", "n_recurring", "matches"]
        prefixes = self._linkable.selectExpr(
            *metadata_cols,
            "n_rare",
            "transform(prefix, token -> hash(token)) AS prefix",
        )
        pruned_prefix = expr(
            "slice(prefix, 1, n_rare) || slice(prefix, n_rare + skipped + 1, size(prefix))"
        )
        tiled = cells.join(prefixes.hint("merge"), "doc_id").select(
            "cell",
            explode(tiles).alias("tile"),
            "label",
            *metadata_cols,
            pruned_prefix.alias("prefix"),
        )

        def filter_candidates(tile):
            columns = ["cell", "tile", "doc_id", "label"]
            return (
                tile.filter(candidate_mask(tile, similarity))
                .group_by(columns, use_threads=False)
                .aggregate([])
            )

        return tiled.groupBy("cell", "tile").applyInArrow(
            filter_candidates, "cell long, tile long, doc_id long, label long"
        )

    @staticmethod
    def _with_label(df: DataFrame, roots: DataFrame) -> DataFrame:
        joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        return joined.selectExpr("* EXCEPT (root)", "coalesce(root, doc_id) AS label")

    def _per_document(self, digest_labels: DataFrame, output_col: str) -> DataFrame:
        joined = salted_join(
            self._digests.drop("bytes"), digest_labels, ["digest"], ["doc_id"]
        ).distinct()
        return joined.selectExpr(
            "doc_id", "n_shingles", f"if(n_shingles = 0, doc_id, label) AS {output_col}"
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin`` component, preserving all columns.

    Rows with a null id or a null or blank text are never linked, so they are kept. If several rows share a retained
    id, only one is kept: the first when ordered by text.
    """
    passthrough = PassthroughColumns(documents)
    df = documents.select(*passthrough.hidden(), col("doc_id").cast("long"), "text")
    duplicates = (
        JaccardJoin(documents, shingle_words, threshold)
        .components()
        .where("doc_id != component_id")
    )
    drop_flags = union_all(
        duplicates.selectExpr("doc_id", "true AS goes"),
        df.where("doc_id IS NOT NULL").selectExpr("doc_id", "false AS goes"),
    )
    id_stats = aggregate(
        drop_flags, ["doc_id"], "bool_or(goes) AS goes", "count(*) AS votes"
    )
    affected_ids = Lookup.of(
        id_stats.where("votes > 1").drop("votes"), "count_if(NOT goes) AS repeated"
    )
    deduplicated = size_aware_join(
        df, affected_ids.select("doc_id"), ["doc_id"], "anti"
    )
    if affected_ids.measures["repeated"]:
        repeated_id_rows = size_aware_join(
            df, affected_ids.where("NOT goes").select("doc_id"), ["doc_id"], "semi"
        )
        ranked = repeated_id_rows.selectExpr(
            "*", "row_number() OVER (PARTITION BY doc_id ORDER BY text) AS number"
        )
        deduplicated = deduplicated.unionByName(
            ranked.where("number = 1").drop("number")
        )
    return deduplicated.select(*passthrough.restored())


def _select_representatives(rows: pa.Table) -> pa.Table:
    """Return one matching text row for each marker row (null text) in a block."""
    keys = list(zip(rows["doc_id"].to_pylist(), rows["digest"].to_pylist()))
    has_text = rows["text"].is_valid().to_pylist()
    index_by_key = {key: index for index, key in enumerate(keys) if has_text[index]}
    return rows.take(
        pa.array(
            [index_by_key[key] for key, is_text in zip(keys, has_text) if not is_text],
            pa.int64(),
        )
    )


def _tiles_along_tree() -> Column:
    """Return a row's tile ids, where tile ``n`` pairs part ``n`` with its parent in a tree of the parts."""
    children = f"sequence({_TREE_FAN_OUT}L * part + 1, {_TREE_FAN_OUT}L * (part + 1))"
    return expr(
        f"filter(array_prepend({children}, bigint(part)), n -> n < parts AND (n > 0 OR parts = 1))"
    )


def _tiles_with_open_parts() -> Column:
    """Return a row's tile ids, with a tile for each pair of parts that includes any of the first ``open_parts``."""
    paired_parts = "filter(sequence(0, if(part < open_parts, parts, open_parts) - 1), n -> n != part OR parts = 1)"
    return expr(
        f"transform({paired_parts}, n -> bigint(least(n, part)) * parts + greatest(n, part))"
    )
