"""Spreadsheet-compatible CSV exports."""

import csv
import io
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from sensorloom.functions.columns import columns
from sensorloom.operators.small_tables import collect_small
from sensorloom.sources.folders import CSV_OPTIONS
from sensorloom.storage import Files


def export_csv(df: DataFrame, folder: str, order_cols: Sequence[str | Column]) -> None:
    """Write CSV files with headers to a new folder. Rows are globally sorted when files are read in name order."""
    df.orderBy(*columns(order_cols)).write.options(timeZone="UTC", **CSV_OPTIONS).csv(
        folder
    )


def format_matrix_csv(
    labels: Sequence[str], matrix: Sequence[Sequence[float | None]]
) -> str:
    """Format a square matrix as CSV with row and column labels. None and NaN cells are left empty."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(["", *labels])
    for label, row in zip(labels, matrix):
        writer.writerow(
            [
                label,
                *[
                    "" if cell is None or math.isnan(cell) else float(cell)
                    for cell in row
                ],
            ]
        )
    return buffer.getvalue()


def export_correlations(pairs_df: DataFrame, cols: Sequence[str], path: str) -> None:
    """Write the output of ``correlation_matrix`` to a single CSV file as a square matrix."""
    rows = collect_small(
        pairs_df.select("col_x", "col_y", "r"), len(cols) ** 2, "pairs of columns"
    )
    corr = {(x, y): value for x, y, value in rows}
    Files(pairs_df.sparkSession).create(
        path, format_matrix_csv(cols, [[corr[x, y] for y in cols] for x in cols])
    )
