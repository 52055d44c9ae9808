"""Streaming jobs on product exports and edits."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clock import day_of
from larder.functions.names import quoted
from larder.operators.cleaning import complete_rows, with_finite
from larder.operators.clusters import summarise_clusters
from larder.operators.edits import newest_edits
from larder.operators.models import Centroids, ClusterModel
from larder.operators.numbering import IDS_PER_PARTITION, with_generated_ids
from larder.operators.scaling import Scaler
from larder.plans import datasets
from larder.schemas import PRODUCT_SCHEMA
from larder.sources.exports import stream_products, unpack_archive
from larder.sources.files import Folder
from larder.sources.incremental import AppendTable, UpsertTable
from larder.sources.inputs import read_input, create_local_df, stream_input
from larder.sources.scratch import output_folder
from larder.sources.tables import ParquetTable
from larder.streaming.job import StreamJob, collect_distinct_days, is_pending


class ContinuousSeed(StreamJob):
    """Appends each new export's records to the raw table exactly once, with stable ids."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"id bigint, file_name string, {PRODUCT_SCHEMA}"
        self.raw = AppendTable(spark, f"{folder}/products_raw", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(self.raw, batch_id):
            max_reserved_id = self.raw.pointer.properties.get("ids_reserved_to", -1)
            products_df = with_generated_ids(batch_df, above=max_reserved_id)
            max_reserved_id += batch_df.rdd.getNumPartitions() * IDS_PER_PARTITION
            self.raw.append(
                products_df, batch_id=batch_id, ids_reserved_to=max_reserved_id
            )

    def result(self) -> DataFrame:
        return self.raw.read()


class EditScorer(StreamJob):
    """Maintains the cluster assignment of each barcode's latest edit, using a fixed model."""

    def __init__(self, spark: SparkSession, folder: str, model: ClusterModel):
        super().__init__(spark, folder)
        self._model = model
        schema = "code string, last_modified_t bigint, edit_id bigint, prediction int"
        self.clusters = UpsertTable(
            spark, f"{folder}/code_clusters", schema, newest_edits
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._model.score(stream_df).select(
            "code", "last_modified_t", "edit_id", "prediction"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(self.clusters, batch_id):
            self.clusters.upsert(newest_edits(batch_df), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.clusters.read().drop("last_modified_t")


class EditDeduplicator:
    """Deduplicates edits across micro-batches using a table of the edits already processed.

    Duplicates share their `received_at`, so a batch is checked only against its own day partitions.
    """

    def __init__(self, spark: SparkSession, root: str, features: Sequence[str]):
        feature_ddl = ", ".join(f"{quoted(feature)} double" for feature in features)
        schema = f"edit_id bigint, received_at timestamp, {feature_ddl}"
        self._features = features
        self._table = AppendTable(spark, root, schema, day_of("received_at"))

    def narrow(self, edits_df: DataFrame) -> DataFrame:
        """Project `edits_df` to the schema of the deduplication table."""
        feature_cols = (
            F.col(quoted(name)).cast("double").alias(name) for name in self._features
        )
        return edits_df.select("edit_id", "received_at", *feature_cols)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return previously unseen edits. A replayed batch returns the same edits."""
        if is_pending(self._table, batch_id):
            seen_df = self._table.read(
                collect_distinct_days(batch_df, day_of("received_at"))
            )
            new_df = batch_df.dropDuplicates(["edit_id"]).join(
                seen_df, "edit_id", "left_anti"
            )
            self._table.append(new_df, batch_id=batch_id)
        return self._table.last_written()


class IncrementalScaler(StreamJob):
    """Updates a scaler's running moments with each complete edit exactly once.

    `fit_start` returns the initial scaler and is called only if none has been persisted yet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fit_start: Callable[[], Scaler]
    ):
        super().__init__(spark, folder)
        self.table = ParquetTable(spark, f"{folder}/scaler")
        self._start = self.scaler() if self.table.exists() else fit_start()
        self._seen = EditDeduplicator(
            spark, f"{folder}/seen_edits", self._start.features
        )

    def scaler(self) -> Scaler:
        """Return the scaler as of the last committed batch."""
        return (
            Scaler.from_frame(self.table.read()) if self.table.exists() else self._start
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._seen.narrow(complete_rows(stream_df, self._start.features))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(self.table, batch_id):
            batch_scaler = Scaler.fit(
                self._seen.admit(batch_df, batch_id), self._start.features
            )
            merged_scaler = self.scaler().merged(batch_scaler)
            self.table.replace(merged_scaler.to_frame(self.spark), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.scaler().to_frame(self.spark).drop("position")


class StreamingKMeans(StreamJob):
    """Updates a model's centroids from the edit stream with mini-batch k-means (Sculley, 2010).

    Each update moves a centroid to the weighted mean of its previous position and the new edits
    assigned to it. Weights are initialised by `start_weights` on the first run and grow with every
    edit. A `decay` below 1 shrinks the weights at each update, reducing the influence of old data.
    Every batch produces one update and one persisted model, regardless of its size.
    """

    _SCHEMA = "prediction int, centroid array<double>, weight double, edit_count bigint, shift double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: ClusterModel,
        start_weights: Callable[[], Mapping[int, float]],
        decay: float = 1.0,
    ):
        super().__init__(spark, folder)
        self._scaler = model.scaler
        self._origin = model.centroids
        self._start_weights = start_weights
        self._decay = decay
        self._seen = EditDeduplicator(
            spark, f"{folder}/seen_edits", self._scaler.features
        )
        self.table = ParquetTable(spark, f"{folder}/centroids")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._seen.narrow(with_finite(stream_df, self._scaler.features))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_pending(self.table, batch_id):
            return
        edits_df = self._scaler.transform(self._seen.admit(batch_df, batch_id))
        cluster_ids = self._origin.numbers
        state = sorted(self.result().collect())
        positions = np.array([row.centroid for row in state])
        weights = np.array([row.weight for row in state])
        counts = np.array([row.edit_count for row in state])
        weights *= self._decay
        for cluster in summarise_clusters(
            Centroids(cluster_ids, positions).assign(edits_df)
        ).collect():
            idx = cluster_ids.index(cluster.prediction)
            weights[idx] += cluster.point_count
            counts[idx] += cluster.point_count
            learning_rate = cluster.point_count / weights[idx]
            positions[idx] += learning_rate * (cluster.centroid - positions[idx])
        self.table.replace(self._frame(positions, weights, counts), batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return each centroid with its weight, edit count and shift from its initial position."""
        if self.table.exists():
            return self.table.read()
        initial_weights = self._start_weights()
        weights = [
            initial_weights.get(cluster_id, 0.0) for cluster_id in self._origin.numbers
        ]
        return self._frame(self._origin.positions, weights, [0] * len(weights))

    def _frame(
        self, positions: np.ndarray, weights: Sequence, counts: Sequence
    ) -> DataFrame:
        shifts = np.linalg.norm(positions - self._origin.positions, axis=1)
        rows = zip(self._origin.numbers, positions, weights, counts, shifts)
        return create_local_df(self.spark, rows, self._SCHEMA).coalesce(1)


def stream_seed_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally ingest the CSV files that arrive in `inbox` and return the raw table.

    If `inbox` is omitted, the archived exports are unpacked once into a folder next to the table.
    """
    job = ContinuousSeed(spark, f"{output_folder(spark, out_dir)}/continuous_seed")
    inbox = inbox or _get_or_create_inbox(
        read_input(spark, data_dir, "product_csv"), job.folder
    )
    return job.catch_up(stream_products(spark, inbox))


def stream_score_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each barcode's latest edit and cluster assignment from the edit stream."""
    folder = f"{output_folder(spark, out_dir)}/edit_scorer"
    job = EditScorer(
        spark, folder, _get_or_create_model_snapshot(spark, data_dir, folder)
    )
    return job.catch_up(stream_input(spark, data_dir, "product_edits"))


def stream_scaler_moments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the raw table's scaler from the edit stream."""
    folder = f"{output_folder(spark, out_dir)}/running_scaler"
    job = IncrementalScaler(
        spark, folder, lambda: datasets.fit_training_scaler(spark, data_dir)
    )
    return job.catch_up(stream_input(spark, data_dir, "product_edits"))


def stream_centroid_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the current centroids, weighted by training cluster size, from the edit stream."""
    folder = f"{output_folder(spark, out_dir)}/drifting_centroids"
    model = _get_or_create_model_snapshot(spark, data_dir, folder)

    def compute_cluster_sizes() -> dict[int, int]:
        scored_df = model.score(datasets.read_training_rows(spark, data_dir))
        return dict(scored_df.groupBy("prediction").count().collect())

    job = StreamingKMeans(spark, folder, model, compute_cluster_sizes)
    return job.catch_up(stream_input(spark, data_dir, "product_edits"))


def _get_or_create_model_snapshot(
    spark: SparkSession, data_dir: str, job_folder: str
) -> ClusterModel:
    """Load the job's model snapshot, creating it on the first run.

    Later runs must use the same scaling and centroids, even if the input tables change.
    """
    snapshot = ParquetTable(spark, f"{job_folder}/model")
    if not snapshot.exists():
        snapshot.replace(datasets.load_current_model(spark, data_dir).to_frame(spark))
    return ClusterModel.from_frame(snapshot.read())


def _get_or_create_inbox(lines_df: DataFrame, job_folder: str) -> str:
    """Return the inbox path, unpacking the archive only on the first run.

    The stream would treat the same files under a different path as new input.
    """
    folder = Folder(lines_df.sparkSession, job_folder)
    if not folder.exists("inbox.json"):
        name = folder.reserve("inbox")
        unpack_archive(lines_df, folder.path(name), keep_names=True)
        folder.create_json("inbox.json", {"folder": name})
    return folder.path(folder.read_json("inbox.json")["folder"])
