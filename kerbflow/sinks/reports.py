"""Human-readable text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.operators.frames import local_table


def format_markdown_table(report: DataFrame) -> str:
    """Format an aggregate, such as one row per zone or metric, as an aligned Markdown table."""
    rows = report.collect()
    cells = [report.columns, *([_cell(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
    cells.insert(1, ["-" * width for width in widths])
    return "\n".join(
        f"| {' | '.join(map(str.ljust, line, widths))} |" for line in cells
    )


def write_report(report: DataFrame, path: str, replace: bool = False) -> None:
    """Write the output of :func:`format_markdown_table` to a directory as a single file.

    Fails if the directory already exists, unless ``replace`` is set.
    """
    text_df = local_table(
        report.sparkSession, [(format_markdown_table(report),)], "value STRING"
    )
    text_df.write.mode("overwrite" if replace else "errorifexists").text(path)


def _cell(value: object) -> str:
    if value is None:
        return "-"
    return f"{value:.4f}" if isinstance(value, float) else str(value)
