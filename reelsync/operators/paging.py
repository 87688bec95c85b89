"""Pagination of the film index in creation order. Ties are broken by id, so pages never overlap or skip rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
)

from reelsync.operators.ordering import add_row_numbers
from reelsync.schemas import FILM

# The number of documents per page.
DEFAULT_PAGE_SIZE = 15
# Pages ending within this many rows rank the leading keys in a single task. Deeper pages number all keys in parallel.
MAX_LEADING_KEYS = 10_000


def _creation_order() -> list[Column]:
    return [asc_nulls_last("created"), asc("id")]


def _number_index_keys(index: DataFrame) -> DataFrame:
    keys = index.select(lit(FILM.index_name).alias("index_name"), "id", "created")
    return add_row_numbers(keys, ["index_name"], _creation_order(), "position")


def page(
    index: DataFrame, offset: int, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of documents, each with its 1-based rank in `place`. Use `paginate_ids` to list all pages.

    Only the sort keys are ranked; the full documents are joined back afterwards.
    """
    if offset + page_size <= MAX_LEADING_KEYS:
        leading_keys = (
            index.select("id", "created")
            .orderBy(*_creation_order())
            .limit(offset + page_size)
        )
        ranked_ids = leading_keys.select(
            "id", row_number().over(Window.orderBy(*_creation_order())).cast("long")
        )
    else:
        ranked_ids = _number_index_keys(index).select("id", col("position") + 1)
    page_ids = ranked_ids.toDF("id", "place").filter(
        col("place").between(offset + 1, offset + page_size)
    )
    return index.join(page_ids, "id").select("place", *index.columns)


def paginate_ids(index: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return one (page_from, ids, created, total) row per page of the index, with both arrays in page order."""
    page_from = (col("position") - col("position") % page_size).alias("page_from")
    hits = sort_array(collect_list(struct("position", "id", "created")))
    pages = _number_index_keys(index).groupBy(page_from).agg(hits.alias("hits"))
    return pages.selectExpr(
        "page_from", "hits.id AS ids", "hits.created", f"{index.count()}L AS total"
    )
