import os

from reelrank.sources import stores


def test_stored_stage_is_reused_until_its_input_changes(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "stages")

    def stage():
        params = {"input": stores.input_state(spark, folder, ["numbers"])}
        rows, stored = stores.materialize(spark, root, "all", params, lambda: spark.read.parquet(f"{folder}/numbers.parquet"))
        return rows.count(), stored

    spark.range(3).write.parquet(f"{folder}/numbers.parquet")
    unfinished = stores.stage_key("all", {"input": stores.input_state(spark, folder, ["numbers"])})
    os.makedirs(f"{root}/all/{unfinished}/broken")
    assert stage() == (3, True)
    assert stage() == (3, False)
    spark.range(2).write.mode("append").parquet(f"{folder}/numbers.parquet")
    assert stage() == (5, True)


def test_one_pass_stores_samples_and_rejects(spark, tmp_path):
    """Made-up events: a good one, one with a sample without a movie, and one with a short history."""
    slots = lambda *items: [(k, i, 1, 1, int(k == 0)) for k, i in enumerate(items)]
    rows = [
        (0, 20, [1] * 20, [1] * 20, [1, 2], slots(5, 6), "train"),
        (0, 81, [2] * 20, [1] * 20, [1, 2], slots(7, None), "test"),
        (1, 20, [3] * 9, [1] * 9, [1, 2], slots(8), "train"),
    ]
    events = spark.createDataFrame(rows, stores.SAMPLE_EVENTS.replace(" table string,", ""))
    stores.write_samples(events, f"{tmp_path}/store")
    keys = lambda table, split=None: sorted((r.user_idx, r.position, r.slot) for r in stores.read_samples(spark, f"{tmp_path}/store", split, table).collect())
    assert keys("samples") == [(0, 20, 0), (0, 20, 1), (0, 81, 0)] and keys("samples", "test") == [(0, 81, 0)]
    assert keys("rejects") == [(0, 81, 1), (1, 20, 0)]
    assert spark.read.parquet(f"{tmp_path}/store").where("table = 'samples'").count() == 2, "an event's history is stored once"
