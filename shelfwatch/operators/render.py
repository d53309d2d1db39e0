"""HTML tables and report messages rendered inside Spark.

Rows are rendered to ``<tr>`` strings on the executors; each table is a
grouped aggregate that sorts its rendered rows and joins them, part by part
where a table can be long.  Rendering is
meant for summary sheets (one row per brand, vendor or team); part-level
sheets are exported as datasets instead.
"""

from __future__ import annotations

import html

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Alert tables are long and read row by row: thin rules between rows, figures
# lined up by equal-width digits.  The contact-center tables are short and read
# across: a frame around every cell.
ALERT_STYLE = (
    "<style>table{border-spacing:0;font:13px Verdana,sans-serif;font-variant-numeric:tabular-nums}"
    "th{border-bottom:2px solid #456;text-align:left}td{border-bottom:1px solid #cde}"
    "th,td{padding:4px 10px;vertical-align:top}</style>"
)
BOARD_STYLE = (
    "<style>table{border:1px solid #456;font:13px Verdana,sans-serif}"
    "th{background:#def}th,td{border:1px solid #9ab;padding:3px 9px;text-align:right}</style>"
)


def header_html(labels: list[str]) -> str:
    return "<tr>" + "".join(f"<th>{html.escape(label)}</th>" for label in labels) + "</tr>"


def empty_table_html(labels: list[str]) -> str:
    return "<table>" + header_html(labels) + "</table>"


def row_html(cells: list[Column]) -> Column:
    """One ``<tr>`` of already-escaped cell texts (NULL cells read as empty)."""
    parts = [F.lit("<tr>")]
    for c in cells:
        parts += [F.lit("<td>"), F.coalesce(c, F.lit("")), F.lit("</td>")]
    parts.append(F.lit("</tr>"))
    return F.concat(*parts)


def _joined(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Texts ``h`` joined in the order of ``k`` per group, with the sum of ``n``."""
    agg = rows.groupBy(*group_cols).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.array_sort(F.collect_list(F.struct("k", "h"))).alias("_rs"))
    return agg.select(*group_cols, "n", F.array_join(F.transform("_rs", lambda r: r["h"]), "").alias("h"))


def html_tables(rows: DataFrame, group_cols: list[str], sort_key: Column, cells: list[Column],
                labels: list[str], part: Column | None = None) -> DataFrame:
    """One HTML table per ``group_cols`` group: ``(*group_cols, rows, table_html)``.

    With no group columns the result is exactly one row, an empty input giving
    a header-only table.  Rows of a large table are sorted and joined per
    ``part`` first; the table then joins finished parts in their order.
    """
    one = rows.select(*group_cols, *([part.alias("_part")] if part is not None else []), F.lit(1).alias("n"), sort_key.alias("k"), row_html(cells).alias("h"))
    if part is not None:
        one = _joined(one, [*group_cols, "_part"]).withColumnRenamed("_part", "k")
    return _joined(one, group_cols).select(*group_cols, F.col("n").alias("rows"),
                                           F.concat(F.lit("<table>" + header_html(labels)), F.col("h"), F.lit("</table>")).alias("table_html"))


def join_sections(sections: DataFrame, group_cols: list[str], style: str, intro: str, outro: str) -> DataFrame:
    """Join titled sections into message bodies per ``group_cols``.

    ``sections`` holds ``(*group_cols, section_order, title, rows, table_html)``;
    the result is ``(*group_cols, rows, body)`` where ``rows`` totals the
    sections' data rows.
    """
    part = F.struct(F.col("section_order").alias("o"),
                    F.concat(F.lit("<h3>"), F.col("title"), F.lit("</h3>"), F.col("table_html")).alias("h"))
    agg = sections.groupBy(*group_cols).agg(F.sum("rows").alias("rows"),
                                            F.array_sort(F.collect_list(part)).alias("_parts"))
    joined = F.array_join(F.transform(F.col("_parts"), lambda p: p["h"]), "\n")
    prefix = f"<!DOCTYPE html><html><head><meta charset='utf-8'>{style}</head><body>{intro}"
    suffix = f"{outro}</body></html>"
    return agg.select(*group_cols, F.col("rows").cast("long").alias("rows"),
                      F.concat(F.lit(prefix), joined, F.lit(suffix)).alias("body"))


def relabel(df: DataFrame, labels: dict[str, str], drop: list[str] | None = None) -> DataFrame:
    """Apply display headers to a sheet and drop helper columns."""
    return df.drop(*(drop or [])).withColumnsRenamed(labels)


def string_array(values) -> Column:
    """A sorted literal ``array<string>`` (empty when no values)."""
    return F.array(*[F.lit(v) for v in sorted(values)]).cast("array<string>")
