"""Near-duplicate detection for embeddings: an exact cosine similarity self-join with a pigeonhole filter.

Unit vectors with high cosine similarity have a small Euclidean distance. If their dimensions are split into blocks,
each with a share of the squared distance threshold, a matching pair is within that share in at least one block.

1. Deduplicate equal vectors into weighted *points*. Rotate each point and split it into one subvector per block.
2. Range-join each block independently on its subvectors. A grid partitions the block into *cells*, which get finer as
   the point count grows. Cells that are still oversized are joined in *tiles* of bounded size.
3. Fetch full vectors only for points that have a candidate, and verify each candidate pair in exactly one tile.
4. Emit each point's link count and one connected point per tile. Candidate pairs are never shuffled.

A very large cluster of near duplicates would still take quadratic time. Points within half the distance threshold of
its centre form a *clique*: the triangle inequality guarantees that they match, so they are counted, not compared.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, size

from skyferry.functions.sql import quoted
from skyferry.llm.arrays import unpack_column
from skyferry.llm.frames import IS_VALID_EMBEDDING, salted_join
from skyferry.llm.subspaces import NO_CLIQUE, Subspaces, Tile
from skyferry.operators.components import connected_components
from skyferry.operators.lookup import Lookup, expected_count_expr, join_lookup
from skyferry.operators.relational import aggregate, union_all
from skyferry.sources.scratch import materialize

# Maximum number of points sampled to find hubs (centres of large clusters). Hubs only affect performance.
HUB_SAMPLE_SIZE = 2048

# Points near a cut are replicated to both sides, so each cut shrinks a cell by a factor of less than 2.
_SHRINK_PER_CUT = 1.6

_CELL_KEY = ["space", "block", "cell"]
_TILE_KEY = [*_CELL_KEY, "length", "cuts", "low_part", "high_part"]

_GeometryFactory = Callable[[int], Subspaces]


class CosineJoin:
    """Links ``vectors`` (integer ``vec_id``, array ``embedding``) whose cosine similarity is at least ``threshold``.

    Similarity is computed on the original vectors in double precision. Vectors are compared only if they have the same
    length and, unless ``within`` is None, equal values in that column. A row has no links if that value or its id is
    null, or if its vector is null, empty, zero or has a null or non-finite element. Every row counts as a vector:
    duplicate rows link to each other, and different vectors that share an id merge their components. Other columns are
    ignored, and empty input gives an empty result.

    ``block_size`` (maximum dimensions per block) and ``part_rows`` (points per half tile) only affect partitioning.
    With a block size well below 16, chance matches give most points of a large table a false-positive candidate.
    """

    def __init__(
        self,
        vectors: DataFrame,
        threshold: float = 0.98,
        within: str | None = None,
        *,
        block_size: int = 16,
        part_rows: int = 4096,
    ):
        if not 0 < threshold < 1 or block_size < 1 or part_rows < 1:
            raise ValueError(
                "threshold must lie between 0 and 1, and block_size and part_rows must be positive"
            )
        self._geometry = partial(Subspaces, threshold=threshold, block_size=block_size)
        self._part_rows = part_rows
        element_type = (
            "float"
            if vectors.select("embedding").dtypes[0][1] == "array<float>"
            else "double"
        )
        df = vectors.selectExpr(
            "bigint(vec_id) AS vec_id",
            f"CAST(embedding AS array<{element_type}>) AS embedding",
            f"{quoted(within) if within else 0} AS label",
        )
        is_valid = f"vec_id IS NOT NULL AND label IS NOT NULL AND {IS_VALID_EMBEDDING}"
        digest_expr = (
            "struct(xxhash64(1, label, embedding), xxhash64(2, embedding, label))"
        )
        self._rows = df.selectExpr(
            "*", f"if({is_valid}, {digest_expr}, NULL) AS digest"
        )

    def components(self) -> DataFrame:
        """Return vec_id, ``n_links`` to other rows, ``component_id`` and a ``kept`` flag for every input row.

        ``component_id`` is the minimum id in the row's connected component, and the row with that id is kept. Rows
        with a null id are also kept and have a null component.
        """
        links_df = materialize(
            union_all(self._verified_links(), self._links_within_cliques())
        )
        link_counts_df = aggregate(links_df, ["point"], "sum(n_links) AS n_links")
        roots_df = connected_components(links_df).withColumnRenamed("node", "vec_id")
        points_df = (
            self._points.join(link_counts_df.hint("merge"), "point", "left")
            .join(roots_df.hint("merge"), "vec_id", "left")
            .selectExpr(
                "digest",
                "coalesce(n_links, 0) + copies - 1 AS n_links",
                "coalesce(root, vec_id) AS root",
            )
        )
        ids_df = materialize(self._rows.select("vec_id", "digest"))
        result_df = union_all(
            salted_join(ids_df, points_df, ["digest"], ["vec_id"]),
            ids_df.where("digest IS NULL"),
        )
        return result_df.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
            "coalesce(root = vec_id, true) AS kept",
        )

    @cached_property
    def _points(self) -> DataFrame:
        """One row per distinct label and vector, with its minimum vec_id, ``copies``, ``code`` and unique point id."""
        distinct_df = aggregate(
            self._rows.where("digest IS NOT NULL"),
            ["digest"],
            "min(vec_id) AS vec_id",
            "count(*) AS copies",
            "first(label) AS label",
            "first(embedding) AS embedding",
        ).withColumn("length", size("embedding"))
        encoded_df = distinct_df.mapInArrow(
            partial(_encode_vectors, self._geometry),
            f"{distinct_df.schema.toDDL()}, code binary",
        )
        return materialize(
            encoded_df.withColumn("point", monotonically_increasing_id())
        )

    @cached_property
    def _comparable(self) -> DataFrame:
        """Points that share a ``space`` (label and length) with another point, with its ``cuts`` and their clique."""
        space_sizes_df = aggregate(
            self._points,
            ["label", "length"],
            "min(point) AS space",
            "count(*) AS points",
        )
        spaces = Lookup.of(
            space_sizes_df.where("points > 1"), "coalesce(sum(points), 0) AS points"
        )
        cuts_expr = f"int(greatest(ceil(log({_SHRINK_PER_CUT}, points / {self._part_rows})), 0)) AS cuts"
        space_lookup = spaces.select(
            "label", "length", "space", cuts_expr, expected_count_expr("points")
        )
        points_df = join_lookup(self._points, space_lookup, ["label", "length"]).select(
            "space", "length", "cuts", "point", "vec_id", "copies", "code"
        )
        step = max(1, math.ceil(spaces.measures["points"] / HUB_SAMPLE_SIZE))
        sample_df = (
            self._points.where(f"xxhash64(digest) % {step} = 0")
            .select("length", "code")
            .limit(HUB_SAMPLE_SIZE)
        )
        hubs = {
            length: self._geometry(length).find_hubs(_unpack_codes(batch["code"]))
            for (length,), batch in _group_batches_by(
                sample_df.toArrow().combine_chunks().to_batches(), "length"
            )
        }
        return points_df.mapInArrow(
            partial(_find_cliques, self._geometry, hubs),
            f"{points_df.schema.toDDL()}, clique long",
        )

    def _links_within_cliques(self) -> DataFrame:
        members_df = materialize(
            self._comparable.where(col("clique") != NO_CLIQUE).drop("code")
        )
        totals_df = aggregate(
            members_df,
            ["space", "clique"],
            "sum(copies) AS total",
            "min(vec_id) AS b",
            expected_count_expr("count(*)"),
        )
        return join_lookup(
            members_df, Lookup.of(totals_df), ["space", "clique"]
        ).selectExpr("point", "total - copies AS n_links", "vec_id AS a", "b")

    def _verified_links(self) -> DataFrame:
        """Return one row per linked point and tile: ``n_links``, its id as ``a``, and a connected id as ``b``."""
        geometry = self._geometry
        tiled_df = self._in_tiles()
        candidates_df = tiled_df.groupBy(*_TILE_KEY).applyInArrow(
            lambda table: _filter_candidates(geometry, table),
            tiled_df.drop("piece").schema,
        )
        full_vectors_df = self._points.select(
            "point", "vec_id", "copies", "embedding", "code"
        )
        return (
            candidates_df.join(full_vectors_df.hint("merge"), "point")
            .groupBy(*_TILE_KEY)
            .applyInArrow(
                lambda table: _verify_candidates(geometry, table),
                "point long, n_links long, a long, b long",
            )
        )

    def _in_tiles(self) -> DataFrame:
        """Assign each subvector to a ``part`` of its cell and replicate it to every tile that includes that part.

        The largest clique of an oversized cell gets dedicated parts, numbered after the *open* parts that hold the
        remaining points. The clique's parts do not need to be compared with each other.
        """
        subvectors_df = self._comparable.mapInArrow(
            partial(_split_into_cells, self._geometry),
            "space long, length int, cuts int, point long, clique long, block long, cell long, piece binary",
        )
        cells_df = aggregate(
            aggregate(
                subvectors_df,
                [*_CELL_KEY, f"nullif(clique, {NO_CLIQUE}) AS clique"],
                "count(*) AS points",
            ),
            _CELL_KEY,
            "sum(points) AS points",
            "max(struct(if(clique IS NULL, 0, points) AS points, clique)) AS main",
        )
        oversized_df = cells_df.where(f"points > {2 * self._part_rows}").selectExpr(
            *_CELL_KEY,
            "main.clique AS main",
            f"ceil((points - main.points) / {self._part_rows}) AS open_parts",
            f"ceil(main.points / {self._part_rows}) AS main_parts",
            expected_count_expr("points"),
        )
        joined_df = join_lookup(
            subvectors_df, Lookup.of(oversized_df), _CELL_KEY, "left"
        ).fillna({"open_parts": 1, "main_parts": 0})
        part = "if(clique = main, open_parts + pmod(xxhash64(point), main_parts), pmod(xxhash64(point), open_parts))"
        paired_parts = "sequence(0, if(part < open_parts, open_parts + main_parts, open_parts) - 1)"
        return (
            joined_df.where("open_parts > 0")
            .selectExpr("*", f"{part} AS part")
            .selectExpr("*", f"explode({paired_parts}) AS other")
            .selectExpr(
                *subvectors_df.columns,
                "part",
                "least(part, other) AS low_part",
                "greatest(part, other) AS high_part",
            )
        )


def _encode_vectors(
    geometry: _GeometryFactory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (length,), batch in _group_batches_by(batches, "length"):
        yield batch.append_column(
            "code", _pack_codes(geometry(length).encode(_embedding_matrix(batch)))
        )


def _find_cliques(
    geometry: _GeometryFactory,
    hubs: Mapping[int, np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (length,), batch in _group_batches_by(batches, "length"):
        cliques = np.full(batch.num_rows, NO_CLIQUE)
        if len(hubs.get(length, ())):
            cliques = geometry(length).cliques(
                _unpack_codes(batch["code"]), hubs[length]
            )
        yield batch.append_column("clique", pa.array(cliques))


def _split_into_cells(
    geometry: _GeometryFactory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (length, cuts), batch in _group_batches_by(batches, "length", "cuts"):
        codes = _unpack_codes(batch["code"])
        for block_id, block in enumerate(geometry(length).blocks):
            indices, cells = block.cells(codes[:, block.axes], cuts)
            point_cols = {
                name: batch[name].take(indices)
                for name in ("space", "length", "cuts", "point", "clique")
            }
            cell_cols = {
                "block": np.full(len(indices), block_id),
                "cell": cells,
                "piece": _pack_codes(codes[indices, block.axes]),
            }
            yield pa.record_batch(point_cols | cell_cols)


def _filter_candidates(geometry: _GeometryFactory, table: pa.Table) -> pa.Table:
    table, tile = _build_tile(geometry, table, _unpack_codes(table["piece"]))
    return table.drop_columns("piece").filter(tile.candidates())


def _verify_candidates(geometry: _GeometryFactory, table: pa.Table) -> pa.Table:
    axes = geometry(table["length"][0].as_py()).blocks[table["block"][0].as_py()].axes
    table, tile = _build_tile(geometry, table, _unpack_codes(table["code"])[:, axes])
    link_counts, roots = tile.verify(
        _unpack_codes(table["code"]),
        _embedding_matrix(table),
        table["copies"].to_numpy(),
    )
    columns = {
        "point": table["point"],
        "n_links": link_counts,
        "a": table["vec_id"],
        "b": table["vec_id"].take(roots),
    }
    return pa.table(columns).filter(link_counts > 0)


def _build_tile(
    geometry: _GeometryFactory, table: pa.Table, subvectors: np.ndarray
) -> tuple[pa.Table, Tile]:
    """Sort the table by each subvector's last coordinate and return it with the corresponding tile."""
    order = np.argsort(subvectors[:, -1])
    table, key = table.take(order), table.select(_TILE_KEY).slice(0, 1).to_pylist()[0]
    tile_args = (
        geometry(key["length"]),
        key["block"],
        key["cuts"],
        key["cell"],
        key["low_part"] != key["high_part"],
    )
    return table, Tile(
        *tile_args,
        subvectors[order],
        table["part"].to_numpy(),
        table["clique"].to_numpy(),
    )


def _group_batches_by(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Group each batch by the given integer columns and yield (key, sub-batch) pairs."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
        for key in np.unique(keys, axis=0):
            yield key.tolist(), batch.filter((keys == key).all(axis=1))


def _embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(table.num_rows, -1)


def _pack_codes(codes: np.ndarray) -> pa.Array:
    row_type = pa.binary(codes.shape[1] * codes.itemsize)
    return pa.Array.from_buffers(
        row_type, len(codes), [None, pa.py_buffer(codes.tobytes())]
    ).cast(pa.binary())


def _unpack_codes(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_column(packed, np.int16).reshape(len(packed), -1)
