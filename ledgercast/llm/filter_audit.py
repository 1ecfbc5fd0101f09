"""What each filter removes in every order in which a set of filters can be applied.

A row's mask says which filters it fails. In a given order it is removed by the first filter of its
mask. The orders in which that happens at a given step, after given filters that the row passes,
are neighbours when all orders are sorted: they are an interval of the ranks of permutations. So a
mask's count is added where each of its intervals begins and taken away where it ends, and running
sums over the ranks give what every order removes at every step. Nothing is filtered again, and a
part of the data is reduced to one count per mask before orders come in.

Rows are counted with what is lost besides the row itself, such as labelled good documents.
Null parts are the empty string. An empty table has no parts and no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.documents import read_documents, whole_text
from ledgercast.session import cut_lineage, table_path

#: Maximal runs of anything but ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"


def removal_ends(filters: int) -> np.ndarray:
    """Where intervals of removals begin (1) and end (-1): by mask, step and rank of the order.

    Bit ``k`` of a mask stands for filter ``k``; orders are ranked as sorted lists of filter numbers.
    """
    ends = np.zeros((2**filters, filters, factorial(filters) + 1), dtype=np.int64)

    def visit(passed: tuple[int, ...], begin: int) -> None:
        """Intervals of all orders that start with ``passed``, the first of which has rank ``begin``."""
        size = factorial(filters - len(passed) - 1)
        for place, remover in enumerate(k for k in range(filters) if k not in passed):
            low = begin + place * size
            for mask in range(2**filters):
                if mask >> remover & 1 and not any(mask >> k & 1 for k in passed):
                    ends[mask, len(passed), low] += 1
                    ends[mask, len(passed), low + size] -= 1
            if len(passed) < filters - 1:
                visit((*passed, remover), low)

    visit((), 0)
    return ends


def filter_interactions(rows: DataFrame, part: str, fails: dict[str, str], losses: list[str]) -> DataFrame:
    """One row per part, order of the filters and step.

    ``fails`` maps a letter for each filter, in sorted order, to the boolean column that says which
    rows fail it; ``losses`` names boolean columns whose removed rows are counted too, as ``<name>_lost``.
    Null means false in all of them. Work and result grow with the factorial of the number of filters.
    """
    letters, measures = "".join(fails), ["n", *losses]
    size = len(letters)
    orders = np.array(list(permutations(range(size))))
    names = ["".join(letters[k] for k in order) for order in orders]

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ends, masks = removal_ends(size), np.arange(2**size)
        failing = masks[:, None] >> np.arange(size) & 1
        for batch in batches:
            for name, entries in zip(batch["part"], batch["masks"]):
                counts = np.zeros((2**size, len(measures)), dtype=np.int64)
                for entry in entries:
                    counts[entry["mask"]] = [entry[m] for m in measures]
                # removed rows and losses by measure, order and step
                removed = np.cumsum(np.einsum("mv,msr->vrs", counts, ends), axis=1)[:, :-1]
                n, total, failed = removed[0], counts[:, 0].sum(), counts[:, 0] @ failing
                by_filter = np.bincount(orders.ravel(), weights=n.ravel()).astype(np.int64)
                yield pd.DataFrame({
                    "part": name, "filter_order": np.repeat(names, size), "step": np.tile(np.arange(1, size + 1), len(names)),
                    "kept": (total - np.cumsum(n, axis=1)).ravel(), "removed": n.ravel(),
                    "redundant": (failed[orders] - n).ravel(), "unique_fails": counts[1 << orders, 0].ravel(),
                    **{f"{m}_lost": removed[k].ravel() for k, m in enumerate(losses, 1)}, "shapley": by_filter[orders].ravel(),
                })

    bits = [F.coalesce(F.col(column), F.lit(False)).cast("int") * 2**k for k, column in enumerate(fails.values())]
    lost = [F.count_if(F.coalesce(F.col(m), F.lit(False))).alias(m) for m in losses]
    masks = rows.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), reduce(add, bits).alias("mask")).agg(
        F.count("*").alias("n"), *lost
    )
    entry = F.collect_list(F.struct("mask", *measures)).alias("masks")  # at most one per mask
    counted = [f"{m} long" for m in ("kept", "removed", "redundant", "unique_fails", *(f"{x}_lost" for x in losses), "shapley")]
    schema = ", ".join(["part string", "filter_order string", "step int", *counted])
    return masks.groupBy("part").agg(entry).mapInPandas(audit, schema)


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text, which is never null: few, repeated, shouting or odd-signed words."""
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "short": F.size(words) < 200,
        "repetitive": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "shouting": 100 * capitals.cast("long") > 2 * F.length(text),
        "symbols": text.rlike("[#$%&*|]"),
    }


def mark_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which filters each document fails, whether it is a copy, and whether labels call it good or toxic.

    A copy has the text of a document with a smaller id. Documents without an id come after all
    others, and rows with equal ids are not copies of each other. Texts are compared by SHA-256. A text's
    first document is looked up by id, so many copies of one text do not meet in one task. A document
    labelled more than once is good or toxic if any of its labels says so.
    """
    text = whole_text()
    facts = cut_lineage(docs.select(
        "doc_id", "source", F.unhex(F.sha2(text, 256)).alias("digest"),
        *[fails.alias(name) for name, fails in text_failures(text).items()],
    ))
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    labelled = labels.groupBy(F.col("doc_id").alias("label_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    return (
        facts.join(first, is_first, "left").join(labelled, F.col("doc_id") == F.col("label_id"), "left")
        .withColumn("copy", F.col("first_digest").isNull())
    )


def audit_document_filters(spark: SparkSession, root: str) -> DataFrame:
    """Five filters on all documents, in all 120 orders, for each source."""
    marked = mark_failures(read_documents(spark, root), spark.read.parquet(table_path(root, "labels")))
    fails = {"A": "short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "copy"}
    return filter_interactions(marked, "source", fails, ["good", "toxic"])
