"""Feature preparation: numeric projection, complete rows, assembly, indexing, one-hot."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

#: Most distinct values of an indexed column. They are all held by the driver and by every task.
MAX_LEVELS = 100_000


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the columns whose declared type is numeric, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def numeric_projection(df: DataFrame) -> DataFrame:
    """Keep only the numeric columns, chosen from the schema alone (no job runs)."""
    return df.select(*numeric_columns(df))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every one of ``cols``."""
    return df.dropna(how="any", subset=cols)


def assembler(cols: list[str], output: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """Packs numeric columns into one vector in list order.

    ``handle_invalid='error'`` fails on a null feature; ``'skip'`` drops the row.
    """
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid=handle_invalid)


def assemble(df: DataFrame, cols: list[str], output: str = "features", handle_invalid: str = "error") -> DataFrame:
    return assembler(cols, output, handle_invalid).transform(df)


def as_array(col: str) -> "F.Column":
    """A vector column as array<double> (dense), for plain tables."""
    return vector_to_array(F.col(col), "float64")


def frequency_indexer(input_col: str, output_col: str) -> StringIndexer:
    """Maps values to 0.0, 1.0, ... by falling frequency, ties by value ascending.

    Fitting counts the values with a distributed aggregate; only the list of
    distinct values (the model, one entry per category such as a laboratory
    code or a 0/1 flag) comes back to the driver.
    """
    return StringIndexer(
        inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc", handleInvalid="error"
    )


def fit_frequency_index(rows: DataFrame, input_col: str, output_col: str, max_levels: int = MAX_LEVELS) -> StringIndexerModel:
    """The frequency index of a column's non-null values, refused if there are more than ``max_levels`` different ones.

    They are counted before any of them reaches the driver, so an id passed for a category fails with a clear error.
    """
    known = rows.filter(F.col(input_col).isNotNull())
    if known.select(input_col).distinct().limit(max_levels + 1).count() > max_levels:
        raise ValueError(f"{input_col} has more than {max_levels} different values, too many for an index")
    return frequency_indexer(input_col, output_col).fit(known)


def index_by_frequency(fit_on: DataFrame, apply_to: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Fit a frequency index on ``fit_on`` (nulls left out) and apply it to ``apply_to``.

    Numeric inputs are indexed by their string form, so a 0/1 flag indexes as
    '0' and '1': the more frequent value gets 0.0, a tie going to '0'.
    """
    return fit_frequency_index(fit_on, input_col, output_col).transform(apply_to)


def one_hot(df: DataFrame, index_col: str, output_col: str, drop_last: bool = True) -> DataFrame:
    """One-hot vectors of an index column; with ``drop_last`` the last level is all zeros."""
    encoder = OneHotEncoder(inputCols=[index_col], outputCols=[output_col], dropLast=drop_last)
    return encoder.fit(df).transform(df)


def one_hot_array(df: DataFrame, index_col: str, output_col: str, levels: int) -> DataFrame:
    """One-hot arrays (last level dropped) for a known number of levels.

    MLlib's encoder needs at least two levels; with fewer, every vector is
    empty, which is what dropping the last (or only) level leaves.
    """
    if levels >= 2:
        return one_hot(df, index_col, "_one_hot").withColumn(output_col, as_array("_one_hot")).drop("_one_hot")
    return df.withColumn(output_col, F.array().cast("array<double>"))


def feature_pipeline(label_input: str, features: list[str], label: str = "label", output: str = "features") -> Pipeline:
    """Index a label by frequency, then assemble the features; input columns are kept.

    Fit it on training rows only, so the test side never shapes the index.
    """
    return Pipeline(stages=[frequency_indexer(label_input, label), assembler(features, output)])
