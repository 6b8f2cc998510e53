"""Labelled flights with their train/test split, and cached summary statistics shared across model fits."""

from __future__ import annotations

import math
import threading
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, isnull

from gatelag.concurrency import computed_once
from gatelag.functions.labels import DEFAULT_CLASS_WIDTH, delay_class
from gatelag.operators.binning import BIN_COLUMNS, FeatureBins
from gatelag.operators.counting import value_counts
from gatelag.operators.moments import Moments, collect_moments_by
from gatelag.operators.scaling import FeatureRanges, feature_vector
from gatelag.operators.split import FOLDS, TRAIN_PERCENT, with_split
from gatelag.schema import FEATURES, LABEL, smallest_integer_type
from gatelag.sources.scratch import ScratchTables

MODEL_FIELDS = (*FEATURES, LABEL)

# Rows per task in an iterative fit: the minimum that justifies the startup overhead, and the maximum to hold.
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 2_000_000
# Maximum rows per core that MLlib may cache at once, at about 200 bytes each.
_CACHED_ROWS_PER_CORE = 2_000_000

# Fold ids used to filter rows. Test rows have a null fold.
Folds = Collection[int | None]
TEST_FOLDS: Folds = (None,)


class NoTrainingRowsError(ValueError):
    """Raised when no training rows remain after cleaning and splitting."""

    def __init__(self, message: str = "no usable flight is left to train on"):
        super().__init__(message)


class TrainingSet:
    """A dataset whose ``rows`` contain an id, the features, ``arr_delay``, ``class_label``, ``is_train`` and ``fold``.

    Each summary is computed lazily and cached by fold, so one pass serves every fit in a grid search.
    Scratch tables last until the application ends or, when used as a context manager, until the ``with`` block exits.
    """

    def __init__(
        self,
        rows: DataFrame,
        id_column: str = "flight_id",
        class_width: int = DEFAULT_CLASS_WIDTH,
    ):
        self.rows = rows.selectExpr(
            id_column, *MODEL_FIELDS, "class_label", "is_train", "fold"
        )
        self.spark = rows.sparkSession
        self.id_column = id_column
        self.class_width = class_width
        self._held = ExitStack()
        self._scratch = self._held.enter_context(ScratchTables())

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        self._held.close()

    @classmethod
    def of(
        cls,
        flights: DataFrame,
        id_column: str = "flight_id",
        class_width: int = DEFAULT_CLASS_WIDTH,
        train_percent: int = TRAIN_PERCENT,
    ) -> TrainingSet:
        """Label and split usable flights. A ``train_percent`` of 100 uses all of them for training."""
        return cls(
            label_and_split(flights, id_column, class_width, train_percent),
            id_column,
            class_width,
        )

    def stored(self) -> TrainingSet:
        """Materialize the rows in a narrow scratch table so the raw text is cleaned only once, and return ``self``."""
        self.rows = self._scratch.store(self.rows, "training-set", ["fold"])
        return self

    @property
    def train(self) -> DataFrame:
        return self.in_folds(FOLDS)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(isnull("fold"))

    def in_folds(self, folds: Folds) -> DataFrame:
        return self.rows.where(col("fold").isin(*folds))

    @contextmanager
    def for_iteration(self, folds: Folds) -> Iterator[DataFrame]:
        """Yield the ``features`` and both labels of the rows in ``folds``, for an iterative fit."""
        self.require_rows(folds)
        with self.fitting_turn():
            rows = self._dealt().where(col("fold").isin(*folds))
            yield rows.select(feature_vector().alias("features"), LABEL, "class_label")

    @computed_once
    def fitting_turn(self) -> threading.Semaphore:
        """Return the semaphore to hold during any MLlib fit on rows or cells.

        Each fit caches a copy of its input, so memory limits how many can run concurrently.
        """
        max_cached_rows = (
            self.spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE
        )
        return threading.Semaphore(max(1, max_cached_rows // self.require_rows()))

    def count(self, folds: Folds = FOLDS) -> int:
        return sum(stats.n for stats in self.class_tallies(folds))

    def require_rows(self, folds: Folds = FOLDS) -> int:
        """Return the number of rows in ``folds``, or raise ``NoTrainingRowsError`` if there are none."""
        if not self.count(folds):
            raise NoTrainingRowsError
        return self.count(folds)

    def classes(self, folds: Folds = FOLDS) -> tuple[int, ...]:
        """Return the sorted distinct class labels in ``folds``."""
        self.require_rows(folds)
        return tuple(sorted({stats.class_label for stats in self.class_tallies(folds)}))

    def ranges(self) -> FeatureRanges:
        """Return the feature ranges over all rows, including test rows."""
        self.require_rows()
        mins, maxes = zip(*[(stats.lows, stats.highs) for stats in self._tallies()])
        return FeatureRanges(tuple(map(min, zip(*mins))), tuple(map(max, zip(*maxes))))

    def class_tallies(self, folds: Folds = FOLDS) -> list[Row]:
        """Return the row count ``n`` and the feature ``lows``, ``highs`` and ``totals`` per fold and ``class_label``."""
        return [stats for stats in self._tallies() if stats.fold in folds]

    def moments(self, folds: Folds = FOLDS) -> Moments:
        """Return the moments of the features and the delay over ``folds``."""
        return sum(
            (
                fold_moments
                for fold, fold_moments in self._moments().items()
                if fold in folds
            ),
            Moments.of(MODEL_FIELDS),
        )

    def bins(self, n_bins: int, folds: Folds = FOLDS) -> FeatureBins:
        """Return quantile bins computed only from the rows in ``folds``."""
        return self._bins(n_bins, frozenset(folds))

    def cells(self, n_bins: int, *keys: str, folds: Folds = FOLDS) -> DataFrame:
        """Group the flights in ``folds`` by ``keys`` and binned ``features``, with ``weight`` and ``mean_delay``.

        Flights in the same cell are indistinguishable to a tree, so one weighted row per cell yields the same tree.
        The number of cells is bounded by the bins, regardless of the number of flights.
        """
        cells = self.flat_cells(n_bins, *keys, folds=folds)
        return cells.select(
            *keys, feature_vector(BIN_COLUMNS).alias("features"), "weight", "mean_delay"
        )

    def flat_cells(self, n_bins: int, *keys: str, folds: Folds = FOLDS) -> DataFrame:
        """Return ``cells`` as stored, with an integer ``<feature>_bin`` column per feature instead of the vector."""
        return self._cells(n_bins, keys, frozenset(folds))

    @computed_once
    def _value_counts(self) -> DataFrame:
        return self._scratch.store(
            value_counts(self.train, FEATURES, by=["fold"]), "feature-values"
        )

    @computed_once
    def _bins(self, n_bins: int, folds: frozenset) -> FeatureBins:
        fold_counts = self._value_counts().where(col("fold").isin(*folds))
        bins = FeatureBins.of_counts(
            fold_counts.groupBy("field_name", "value").agg(F.sum("n").alias("n")),
            n_bins,
        )
        if not any(bins.edges):
            raise NoTrainingRowsError
        return bins

    @computed_once
    def _cells(self, n_bins: int, keys: tuple[str, ...], folds: frozenset) -> DataFrame:
        bin_type = smallest_integer_type(0, n_bins - 1)
        cells = (
            self.bins(n_bins, folds)
            .with_bin_numbers(self.in_folds(folds))
            .groupBy(
                *keys, *[expr(f"{bin_type}({name}) AS {name}") for name in BIN_COLUMNS]
            )
            .agg(F.count("*").alias("weight"), avg(LABEL).alias("mean_delay"))
        )
        return self._scratch.store(cells, "cells")

    @computed_once
    def _dealt(self) -> DataFrame:
        """Repartition and sort the training rows by id and persist them. The partition count depends on the row count.

        MLlib seeds its sampling per partition, so this makes forests reproducible regardless of input order and
        cluster size. A table would be re-split on read; a cache preserves the layout and recomputes lost partitions.
        """
        num_rows = self.count()
        num_partitions = math.ceil(
            max(
                math.sqrt(num_rows / _FEWEST_ROWS_PER_TASK),
                num_rows / _MOST_ROWS_PER_TASK,
            )
        )
        partitioned_df = self.train.repartition(
            num_partitions, self.id_column
        ).sortWithinPartitions(self.id_column, *MODEL_FIELDS)
        self._held.callback(partitioned_df.unpersist)
        return partitioned_df.persist(StorageLevel.DISK_ONLY)

    @computed_once
    def _tallies(self) -> list[Row]:
        """Collect statistics per fold and class. The result has at most 4 splits x 181 classes rows."""
        agg_templates = {
            "lows": "min({})",
            "highs": "max({})",
            "totals": "sum(double({}))",
        }
        agg_columns = [
            array(*[expr(sql.format(f)) for f in FEATURES]).alias(name)
            for name, sql in agg_templates.items()
        ]
        return (
            self.rows.groupBy("fold", "class_label")
            .agg(F.count("*").alias("n"), *agg_columns)
            .collect()
        )

    @computed_once
    def _moments(self) -> dict[int | None, Moments]:
        return collect_moments_by(self.rows, MODEL_FIELDS, "fold")


def label_and_split(
    flights: DataFrame,
    id_column: str,
    class_width: int = DEFAULT_CLASS_WIDTH,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Add ``class_label``, ``is_train`` and ``fold`` to usable flights."""
    return with_split(
        flights.withColumn("class_label", delay_class(LABEL, class_width)),
        id_column,
        train_percent,
    )
