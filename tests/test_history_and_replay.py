"""Average history rebuilt from the log, and the resuming topic reader."""

import math

from tradewire.operators.averages import average_history
from tradewire.plans import streams, trade_log
from tradewire.sources.tables import read_table
from tradewire.sources.topics import load_committed, read_file_topic_stream
from tradewire.streaming.topic_reader import deliver_records, starting_offsets
from tradewire.streaming.trade_jobs import Trigger


def test_average_history_against_plain_loop(spark, data_dir):
    rows = trade_log.trades(spark, f"{data_dir}/sf0.001")
    want, totals = {}, {}
    for r in sorted(rows.collect(), key=lambda r: r.log_timestamp):
        total, n = totals.get(r.symbol, (0.0, 0))
        totals[r.symbol] = total + r.price * r.volume, n + 1
        want[r.symbol, int(r.log_timestamp.timestamp() // 5 * 5 + 5)] = totals[r.symbol]
    got = {(r.symbol, int(r.ingest_timestamp.timestamp())): r.price_volume_multiply for r in average_history(rows).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], total / n, rel_tol=1e-9) for k, (total, n) in want.items())
    stored = trade_log.backfill_average_history(spark, f"{data_dir}/sf0.001")
    assert stored.count() == stored.select("uuid").distinct().count() == len(want)


def test_reader_resumes_and_delivers_each_record_once(spark, data_dir, tmp_path):
    topic = read_table(spark, f"{data_dir}/sf0.001", "trade_log")
    folder, run = str(tmp_path / "topic"), str(tmp_path / "run")

    def read(committed, reset):
        first = starting_offsets(spark.read.parquet(folder), f"{run}-{reset}/offsets", committed, reset)
        query = deliver_records(read_file_topic_stream(spark, folder, max_files_per_trigger=1), f"{run}-{reset}/records",
                                f"{run}-{reset}/offsets", f"{run}-{reset}/checkpoint", first, Trigger(available_now=True))
        query.awaitTermination()
        return sorted((r.partition, r.offset) for r in spark.read.parquet(f"{run}-{reset}/records").collect())

    topic.where("offset < 10").coalesce(1).write.parquet(folder)
    assert read({0: 5}, "earliest") == sorted((r.partition, r.offset) for r in topic.where("offset < 10 and (partition > 0 or offset >= 5)").collect())
    assert read({0: 5}, "latest") == [(0, o) for o in range(5, 10)]
    topic.where("offset >= 10").coalesce(1).write.mode("append").parquet(folder)
    for reset, skipped in (("earliest", "partition = 0 and offset < 5"), ("latest", "offset < if(partition = 0, 5, 10)")):
        want = sorted((r.partition, r.offset) for r in topic.where(f"not ({skipped})").collect())
        assert read(None, reset) == want == read(None, reset)
        ends = trade_log.partition_summary(spark, f"{data_dir}/sf0.001").where("topic = 'trades'").collect()
        assert load_committed(spark, f"{run}-{reset}/offsets")[0] == {r.partition: r.max_offset + 1 for r in ends}


def test_replay_reads_a_topic_stored_as_a_folder(spark, data_dir, tmp_path):
    topic = read_table(spark, f"{data_dir}/sf0.001", "trade_log")
    topic.repartition(3).write.parquet(f"{tmp_path}/trade_log.parquet")
    read = streams.trade_topic_replay(spark, str(tmp_path)).select("partition", "offset")
    assert sorted(read.collect()) == sorted(topic.select("partition", "offset").collect())
