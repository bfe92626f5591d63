"""Answer price requests as they arrive, once per request id, however late.

A request may arrive long after newer ones and may be delivered twice. The
stream keeps every answered id in its state, partitioned by id, and lets none
expire, so age decides nothing; a state store on disk (RocksDB) holds as many
ids as the executors' disks do. Each micro-batch validates its new requests,
writes them, and estimates the valid ones with the saved model. Its answers are
written under the batch's number, so a replayed batch replaces its own files and a
restart neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens import schema as S
from estatelens.operators import requests
from estatelens.operators.models import load_bundle
from estatelens.sources.scratch import remove, run_folder

ANSWERS = ("request_id bigint, requested_at timestamp_ntz, reject_reason string, model string, "
           "estimate double, lower double, upper double")
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RequestScorer:
    def __init__(self, spark: SparkSession, bundle_path: str, out_dir: str):
        self.spark = spark
        self.bundle_path = bundle_path
        self.answers_dir = f"{out_dir}/answers"
        # Fail before the stream starts if the model or its MAE is missing.
        _, _, meta = load_bundle(spark, bundle_path)
        if meta.get("mae") is None:
            raise FileNotFoundError(f"saved model at {bundle_path} has no MAE")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        from estatelens.plans.modelling import score_requests
        # Each pass over the batch would look all ids up in the state again, so one pass writes what the later steps read.
        checked = requests.check_limits(batch)
        path = run_folder(self.spark, "requests")
        checked.write.parquet(path)
        checked = self.spark.read.schema(checked.schema).parquet(path)
        estimates = score_requests(self.spark, checked, self.bundle_path)
        answers = checked.select("request_id", "requested_at", "reject_reason").join(estimates, "request_id", "left")
        answers.write.mode("overwrite").parquet(f"{self.answers_dir}/batch={batch_id}")
        remove(self.spark, path)

    def answers(self) -> DataFrame:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.answers_dir)
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], ANSWERS)
        return self.spark.read.schema(ANSWERS).parquet(f"{self.answers_dir}/*")


def answer_requests(spark: SparkSession, source: str, bundle_path: str, state_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer every request file available under ``source`` and return all answers written so far."""
    scorer = RequestScorer(spark, bundle_path, state_dir)
    reader = spark.readStream.schema(S.PRICE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The stream takes its settings when it starts, and keeps its number of state partitions from then on. Each is a small
    # database that every batch opens and saves, so a few for each core are enough.
    partitions = "spark.sql.shuffle.partitions"
    few = min(int(spark.conf.get(partitions)), 4 * spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE, partitions: str(few)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = (reader.parquet(source).dropDuplicates(["request_id"]).writeStream
                 .foreachBatch(scorer.update)
                 .option("checkpointLocation", f"{state_dir}/checkpoint")
                 .trigger(availableNow=True)
                 .start())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    query.awaitTermination()
    return scorer.answers()
