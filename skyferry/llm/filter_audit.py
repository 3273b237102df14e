"""Audit how quality filters overlap and how their order affects the removals attributed to each.

Texts are scanned once and never shuffled: a transducer computes their metrics, and duplicates are detected by digest.
A document's outcome under any filter order depends only on the set of filters it fails, so documents are counted per
failure set and the results for every order are derived from those counts.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property, partial
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame

from skyferry.functions.sql import join_with_commas, literal, quoted, string_array
from skyferry.llm.arrays import slice_batches
from skyferry.llm.frames import salted_join
from skyferry.llm.transducer import COUNT_COLUMNS, Transducer
from skyferry.operators.relational import aggregate
from skyferry.sources.scratch import materialize

SYMBOLS = "#$%&*|"

# Failure conditions: too short, repetitive, too much uppercase, markup or code, and duplicate of an earlier document.
QUALITY_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}

MAX_FILTERS = 7


class FilterAudit:
    """Applies all ``filters`` to all documents, grouping the results into *parts* by the ``part_by`` column.

    ``filters`` maps single-character names to SQL failure conditions over n_words, n_distinct_words, n_code_points,
    n_capitals, n_symbols and is_copy; a condition that evaluates to null counts as a pass. Words are split on ASCII
    whitespace and compared exactly. A document is a duplicate (is_copy) if one with a smaller ``doc_id`` has the same
    text, regardless of that document's part or whether it is removed.

    A null text or part is treated as the empty string, and texts are never truncated. Every row is a document. Rows
    that share an id are not duplicates of each other, and null ids sort last. Other columns are ignored, and empty
    input gives empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        filters: Mapping[str, str] = QUALITY_FILTERS,
        part_by: str = "source",
        symbols: str = SYMBOLS,
    ):
        if not 1 <= len(filters) <= MAX_FILTERS or any(
            len(name) != 1 for name in filters
        ):
            raise ValueError(
                f"Give 1 to {MAX_FILTERS} filters, each named by one character"
            )
        self._filters = dict(filters)
        self._transducer = Transducer(symbols)
        self._texts = documents.selectExpr(
            "bigint(doc_id) AS doc_id",
            f"coalesce(string({quoted(part_by)}), '') AS part",
            "unhex(sha2(coalesce(text, ''), 256)) AS digest",
            "binary(text) AS text",
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """Per-document results: doc_id, part, the text metrics, is_copy and the names of the ``failed`` filters."""
        schema = join_with_commas(
            [
                "doc_id long",
                "part string",
                "digest binary",
                *(f"{name} long" for name in COUNT_COLUMNS),
            ]
        )
        metrics_df = materialize(
            self._texts.mapInArrow(
                partial(_compute_text_metrics, self._transducer), schema
            )
        )
        first_ids_df = aggregate(metrics_df, ["digest"], "min(doc_id) AS first_id")
        flagged_df = salted_join(
            metrics_df, first_ids_df, ["digest"], ["doc_id"]
        ).selectExpr(
            "doc_id",
            "part",
            *COUNT_COLUMNS,
            "doc_id IS DISTINCT FROM first_id AS is_copy",
        )
        failed_names = join_with_commas(
            f"if({condition}, {literal(name)}, '')"
            for name, condition in self._filters.items()
        )
        return flagged_df.selectExpr("*", f"concat({failed_names}) AS failed")

    def overlaps(self, labels: DataFrame) -> DataFrame:
        """Count all ``documents``, and the ``good`` and ``toxic`` ones, per part and set of ``failed`` filters.

        A document is good if any of its ``labels`` (doc_id, quality, toxic) has quality = 1, and likewise for toxic.
        """
        label_flags_df = aggregate(
            labels,
            ["bigint(doc_id) AS doc_id"],
            "bool_or(quality = 1) AS is_good",
            "bool_or(toxic = 1) AS is_toxic",
        )
        doc_counts_df = aggregate(
            self.verdicts, ["doc_id", "part", "failed"], "count(*) AS copies"
        )
        return aggregate(
            doc_counts_df.join(label_flags_df.hint("merge"), "doc_id", "left"),
            ["part", "failed"],
            "sum(copies) AS documents",
            "sum(if(is_good, copies, 0)) AS good",
            "sum(if(is_toxic, copies, 0)) AS toxic",
        )

    def orders(self, labels: DataFrame) -> DataFrame:
        """Return one row per part, ``filter_order`` and one-based ``step``, with the following document counts:

        kept: remaining after this step.
        removed: removed by this step; of these, ``good_lost`` are labelled good and ``toxic_lost`` toxic.
        redundant: fail this step's filter but were removed earlier.
        unique_fails: fail only this step's filter.
        shapley: removed by this filter, summed over all orders. Divide by the number of orders for its Shapley value.
        """
        orders_expr = string_array(map("".join, permutations(self._filters)))
        failure_sets_df = aggregate(
            self.overlaps(labels),
            ["part"],
            "collect_list(struct(failed, documents, good, toxic)) AS sets",
        )
        steps_df = (
            failure_sets_df.selectExpr("*", f"explode({orders_expr}) AS filter_order")
            .selectExpr("*", f"explode(sequence(1, {len(self._filters)})) AS step")
            .selectExpr(
                "*",
                "substring(filter_order, step, 1) AS own",
                "left(filter_order, step - 1) AS earlier",
            )
        )

        def sum_if(alias: str, condition: str, value_expr: str = "it.documents") -> str:
            return f"aggregate(sets, 0L, (total, it) -> total + if({condition}, {value_expr}, 0)) AS {alias}"

        fails_step = "contains(it.failed, own)"
        reaches_step = "translate(it.failed, earlier, '') = it.failed"
        # Among the filters a document fails, each runs first in the same number of orders.
        num_orders_first = f"{math.factorial(len(self._filters))} DIV length(it.failed)"
        return steps_df.selectExpr(
            "part",
            "filter_order",
            "step",
            sum_if("kept", f"{reaches_step} AND NOT {fails_step}"),
            sum_if("removed", f"{reaches_step} AND {fails_step}"),
            sum_if("redundant", f"NOT ({reaches_step}) AND {fails_step}"),
            sum_if("unique_fails", "it.failed = own"),
            sum_if("good_lost", f"{reaches_step} AND {fails_step}", "it.good"),
            sum_if("toxic_lost", f"{reaches_step} AND {fails_step}", "it.toxic"),
            sum_if("shapley", fails_step, f"it.documents * ({num_orders_first})"),
        )


def _compute_text_metrics(
    transducer: Transducer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 2**19):
        passthrough_cols = {name: batch[name] for name in ("doc_id", "part", "digest")}
        yield pa.record_batch(passthrough_cols | transducer.measure(batch["text"]))
