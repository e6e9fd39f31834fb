"""Scaling and one-hot encoding, fitted on the training data and applied unchanged to other data.

The feature vector holds the 32 standardized numeric inputs, then one slot (vector index) per level
of station, weather code and season, with the first level of each dropped. Spark ML's scaler uses
the sample standard deviation and its indexer cannot drop the first level, so both steps are
implemented here as DataFrame operations.
"""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.ordering import with_row_numbers
from panelcast.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from panelcast.session import run_concurrently, truncate_lineage, create_local_dataframe
from panelcast.sources.folders import OutputFolder

FEATURES = "features"
NUMERIC = "_standardized"
SLOTS = "_slots"
BROADCAST_LEVELS = 200_000
_LEVEL_COLUMNS = "column string, level string, slot int"


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation of each numeric input; empty if fitted on no rows."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Compute the statistics of ``train_df``.

        A constant input gets a standard deviation of 1, so it scales to 0.
        """
        value = F.col("value")
        is_constant = F.min(value) == F.max(value)
        moments = (
            train_df.select(
                F.posexplode(F.array(*NUMERIC_INPUTS)).alias("position", "value")
            )
            .groupBy("position")
            .agg(
                F.when(is_constant, F.min(value)).otherwise(F.avg(value)),
                F.when(is_constant, 1.0).otherwise(F.stddev_pop(value)),
            )
            .collect()
        )
        return cls(
            means={NUMERIC_INPUTS[position]: mean for position, mean, _ in moments},
            deviations={
                NUMERIC_INPUTS[position]: stddev for position, _, stddev in moments
            },
        )

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression that standardizes each numeric input."""
        if not self.means:
            return dict.fromkeys(NUMERIC_INPUTS, "double(NULL)")
        return {
            name: f"({name} - {self.means[name]!r}D) / {self.deviations[name]!r}D"
            for name in NUMERIC_INPUTS
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each numeric input with its standardized value."""
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self.expressions().items()}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the statistics for later scoring."""
        OutputFolder(spark, path).publish(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the statistics written by :meth:`save`."""
        return cls(**OutputFolder(spark, path).note())


@dataclass(frozen=True)
class CategoryLevels:
    """The levels of each categorical input seen in training.

    ``table`` is a lookup table of ``column``, ``level`` and ``slot``, which is null for the dropped
    first level. It grows with the number of stations, so it stays a DataFrame. ``sizes`` holds the
    number of slots per column.
    """

    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Index the levels in ``train_df``, sorting strings by code point and numeric codes by value."""
        dtypes = dict(train_df.dtypes)
        struct_exprs = [
            f"struct({position} AS position, '{name}' AS column, string({name}) AS level,"
            f" bigint({0 if dtypes[name] == 'string' else name}) AS number)"
            for position, name in enumerate(CATEGORICAL_INPUTS)
        ]
        levels_df = train_df.selectExpr(
            f"inline(array({', '.join(struct_exprs)}))"
        ).distinct()
        ranked_df = truncate_lineage(
            with_row_numbers(levels_df, ["position", "number", "level"])
        )
        level_counts = dict(ranked_df.groupBy("column").count().collect())

        first_row_numbers, offset = [], 0
        for name in CATEGORICAL_INPUTS:
            first_row_numbers.append(offset + 1)
            offset += level_counts.get(name, 0)
        n_dropped_levels = F.col("position") + 1
        slot = len(NUMERIC_INPUTS) + F.col("row_no") - 1 - n_dropped_levels
        slot_or_null = F.when(~F.col("row_no").isin(first_row_numbers), slot).cast(
            "int"
        )
        return cls(
            table=ranked_df.select("column", "level", slot_or_null.alias("slot")),
            sizes={name: level_counts.get(name, 1) - 1 for name in CATEGORICAL_INPUTS},
        )

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(NUMERIC_INPUTS) + sum(self.sizes.values())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_slot`` with each row's one-hot index; null for a dropped or unseen level."""
        for name, size in self.sizes.items():
            lookup_df = self.table.filter(F.col("column") == name).select(
                F.col("level").alias("_level"), F.col("slot").alias(f"{name}_slot")
            )
            if size <= BROADCAST_LEVELS:
                lookup_df = F.broadcast(lookup_df)
            keyed_df = df.withColumn("_level", F.col(name).cast("string"))
            df = keyed_df.join(lookup_df, "_level", "left").drop("_level")
        return df

    def slot_names(self) -> DataFrame:
        """Map every ``slot`` of the vector to its ``feature`` name, such as ``weather_code_61``."""
        spark = self.table.sparkSession
        numeric_df = create_local_dataframe(
            spark, enumerate(NUMERIC_INPUTS), "slot int, feature string"
        )
        categorical_df = self.table.select(
            "slot", F.concat_ws("_", "column", "level").alias("feature")
        )
        return numeric_df.unionByName(categorical_df.filter(F.col("slot").isNotNull()))

    def save(self, path: str) -> None:
        """Save the levels for later scoring."""
        folder = OutputFolder(self.table.sparkSession, path)
        version = folder.new_version()
        self.table.write.parquet(folder.child(version))
        folder.publish({"version": version, "sizes": self.sizes})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the levels written by :meth:`save`."""
        folder = OutputFolder(spark, path)
        metadata = folder.note()
        levels_df = spark.read.schema(_LEVEL_COLUMNS).parquet(
            folder.child(metadata["version"])
        )
        return cls(levels_df, metadata["sizes"])


@dataclass(frozen=True)
class Preprocessing:
    """The fitted steps that transform the 35 raw inputs into a classifier's feature vector."""

    scaling: Scaling
    levels: CategoryLevels

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the scaling and the category levels on ``train_df`` only."""
        steps = [lambda: Scaling.fit(train_df), lambda: CategoryLevels.fit(train_df)]
        return cls(*run_concurrently(train_df.sparkSession, steps))

    def with_arrays(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as two array columns, storing its one-hot part sparsely.

        ``NUMERIC`` holds the standardized inputs, and ``SLOTS`` the one-hot index of each
        categorical input. Null inputs and levels without a slot are encoded as 0.
        """
        numeric = self.standardized().alias(NUMERIC)
        return self.with_slots(df, SLOTS).select(*df.columns, numeric, SLOTS)

    def with_slots(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add only the slots array of :meth:`with_arrays`, as ``output_col``."""
        slots = F.array(
            *[F.coalesce(f"{name}_slot", F.lit(0)) for name in CATEGORICAL_INPUTS]
        )
        return self.levels.apply(df).select(*df.columns, slots.alias(output_col))

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the vector column ``features``. A null input is encoded as 0."""
        columns = {"_numeric": array_to_vector(self.standardized())}
        first_slot = len(NUMERIC_INPUTS)
        for name, size in self.levels.sizes.items():
            if size:
                # OneHotEncoder drops the last category, so use it for levels without a slot.
                index = F.coalesce(F.col(f"{name}_slot") - first_slot, F.lit(size))
                metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
                columns[f"_{name}"] = index.alias(f"_{name}", metadata=metadata)
            first_slot += size

        indexed_df = self.levels.apply(df).withColumns(columns)
        index_cols = list(columns)[1:]
        one_hot_cols = [f"{name}_one_hot" for name in index_cols]
        if index_cols:
            encoder = OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
            indexed_df = encoder.fit(indexed_df).transform(indexed_df)
        assembler = VectorAssembler(
            inputCols=["_numeric", *one_hot_cols],
            outputCol=FEATURES,
            handleInvalid="keep",
        )
        sized_df = indexed_df.withMetadata(
            "_numeric", {"ml_attr": {"num_attrs": len(NUMERIC_INPUTS)}}
        )
        return (
            assembler.transform(sized_df)
            .select(*df.columns, FEATURES)
            .withMetadata(FEATURES, {})
        )

    def save(self, path: str) -> None:
        """Save the fitted statistics and levels for later scoring."""
        self.scaling.save(self.levels.table.sparkSession, f"{path}/scaling")
        self.levels.save(f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the preprocessing written by :meth:`save`."""
        return cls(
            Scaling.load(spark, f"{path}/scaling"),
            CategoryLevels.load(spark, f"{path}/levels"),
        )

    def standardized(self) -> Column:
        """Return the standardized numeric inputs as an array column, with nulls replaced by 0."""
        scaled_sql = ", ".join(
            f"coalesce({sql}, 0D)" for sql in self.scaling.expressions().values()
        )
        return F.expr(f"array({scaled_sql})")
