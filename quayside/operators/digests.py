"""HTML digests listing the tables that each data steward needs to review.

The input has one row per table: ``steward``, ``table_title``, ``collection_name``, ``iri`` and ``columns``, which is
null unless the table is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    format_string,
    isnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from quayside.functions.text import escape_markup
from quayside.operators.catalog_links import TABLE_KEY
from quayside.operators.joins import salted_join
from quayside.operators.ordering import with_row_numbers

# A digest lists the columns of small tables only if its total and small table counts are both below these limits.
NESTED_TABLE_LIMIT = 30
NESTED_SMALL_TABLE_LIMIT = 20

DEFAULT_TEMPLATE = "<ul>{}</ul>"


def _render_list_item(
    base_url: str,
    iri: Column,
    suffix: str,
    title: Column,
    sublist: Column | None = None,
) -> Column:
    href = escape_markup(concat_ws("", lit(base_url), iri, lit(suffix)))
    sublist_html = lit("") if sublist is None else concat_ws("", sublist)
    return format_string(
        '<li><a href="%s">%s</a>%s</li>', href, escape_markup(title), sublist_html
    )


def _render_table_item(base_url: str, sublist: Column | None = None) -> Column:
    return _render_list_item(
        base_url, col("iri"), "/columns", col("table_title"), sublist
    )


def _render_column_sublist(base_url: str) -> Column:
    items = transform(
        "columns",
        lambda column: _render_list_item(
            base_url, column["iri"], "", column["column_title"]
        ),
    )
    return concat(lit("<ul>"), array_join(items, ""), lit("</ul>"))


def _fill_template(template: str, items: Column) -> Column:
    prefix, placeholder, suffix = template.partition("{}")
    if not placeholder:
        raise ValueError("The template needs {} where the list items go")
    return concat(lit(prefix), items, lit(suffix))


def _build_digest_fragments(tables_df: DataFrame, base_url: str) -> DataFrame:
    """Render one flat list fragment (``piece``) per steward and range partition.

    ``few`` holds the individual entries if their count is below ``NESTED_TABLE_LIMIT``, and is null otherwise.
    """
    titles = concat_ws("\n", "table_title", "columns.column_title")
    entries_df = tables_df.where("steward IS NOT NULL").select(
        "steward",
        struct(
            *TABLE_KEY,
            isnull("columns").alias("is_large"),
            _render_table_item(base_url).alias("flat_item"),
            _render_table_item(base_url, _render_column_sublist(base_url)).alias(
                "item"
            ),
            titles.alias("titles"),
        ).alias("entry"),
    )
    partitioned_df = entries_df.repartitionByRange(
        "steward", "entry.table_title", "entry.collection_name"
    )
    partition_groups = partitioned_df.withColumn(
        "range_no", spark_partition_id()
    ).groupBy("steward", "range_no")
    return partition_groups.agg(
        sort_array(collect_list("entry")).alias("entries")
    ).selectExpr(
        "steward",
        "size(entries) AS table_count",
        "size(filter(entries, e -> NOT e.is_large)) AS small_count",
        f"if(size(entries) < {NESTED_TABLE_LIMIT}, entries, NULL) AS few",
        r"struct(range_no, array_join(entries.flat_item, '') AS item,"
        r" array_join(entries.table_title, '\n') AS titles) AS piece",
    )


def build_steward_digests(
    tables_df: DataFrame, base_url: str, template: str = DEFAULT_TEMPLATE
) -> DataFrame:
    """Build one digest per steward, with ``table_count``, ``small_count``, ``nested``, ``link_titles`` and ``html``.

    Short digests list small tables first, each with its columns as a sublist. To handle skew, tables are sorted and
    rendered in range partitions, which spreads a steward with many tables across tasks; only the rendered fragments are
    concatenated at the end. Each digest is a single value, so use ``build_digest_pages`` if it could exceed the message
    size limit.
    """
    digests_df = (
        _build_digest_fragments(tables_df, base_url)
        .groupBy("steward")
        .agg(
            F.sum("table_count").alias("table_count"),
            F.sum("small_count").alias("small_count"),
            sort_array(flatten(collect_list("few"))).alias("few"),
            sort_array(collect_list("piece")).alias("pieces"),
        )
    )
    is_nested = (col("table_count") < NESTED_TABLE_LIMIT) & col("small_count").between(
        1, NESTED_SMALL_TABLE_LIMIT - 1
    )
    nested_entries = expr(
        "filter(few, e -> NOT e.is_large) || filter(few, e -> e.is_large)"
    )

    def concat_field(field: str, separator: str) -> Column:
        return array_join(
            when(is_nested, nested_entries[field]).otherwise(col("pieces")[field]),
            separator,
        )

    return digests_df.select(
        "steward",
        "table_count",
        "small_count",
        is_nested.alias("nested"),
        concat_field("titles", "\n").alias("link_titles"),
        _fill_template(template, concat_field("item", "")).alias("html"),
    )


def build_digest_pages(
    tables_df: DataFrame,
    base_url: str,
    page_size: int,
    template: str = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Paginate each steward's flat list, returning ``page_no``, ``page_count``, ``table_count`` and ``html``.

    No row or group holds more than ``page_size`` tables, regardless of how many a steward owns.
    """
    sort_cols = [col(name) for name in ("steward", *TABLE_KEY)]
    numbered_df = with_row_numbers(
        tables_df.where("steward IS NOT NULL").select(*sort_cols, "iri"), sort_cols
    )
    offsets_df = numbered_df.groupBy("steward").agg(
        F.min("row_no").alias("first_no"), count("*").alias("total")
    )
    page_groups = salted_join(numbered_df, offsets_df, ["steward"]).groupBy(
        "steward",
        expr(f"(row_no - first_no) div {page_size} + 1").alias("page_no"),
        expr(f"(total - 1) div {page_size} + 1").alias("page_count"),
    )
    items = sort_array(
        collect_list(struct("row_no", _render_table_item(base_url).alias("item")))
    )["item"]
    return page_groups.agg(
        count("*").alias("table_count"),
        _fill_template(template, array_join(items, "")).alias("html"),
    )
