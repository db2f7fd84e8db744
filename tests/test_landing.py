"""Landing files keep their own names, whatever characters these hold."""

from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.session import run_folder
from ledgerflow.sources.landing import ingest_landing_csv

HEADER = "id,event_type,user_id,amount,status,updated_at,ingested_at\n"
NAMES = ["a b%1.csv", "c+d.csv", "é.csv", "plain.csv"]


def test_source_files_are_named_as_written(spark, tmp_path):
    folder = tmp_path / "landing files" / "2024"
    folder.mkdir(parents=True)
    for i, name in enumerate(NAMES):
        (folder / name).write_text(HEADER + f"{i},purchase,u1,1.50,completed,2024-03-01 00:00:00,2024-03-01 00:00:00.000001\n")
    state = run_folder(spark, "landing-names")
    loaded = ingest_landing_csv(spark, str(folder.parent), f"{state}/table", f"{state}/checkpoint", "s3://bucket/")
    assert sorted(r.source_file for r in loaded.collect()) == sorted(f"s3://bucket/2024/{name}" for name in NAMES)


def test_many_files_are_looked_up_in_few_tasks(spark, tmp_path, monkeypatch):
    count = spark.sparkContext.defaultParallelism * 4 + 30
    for i in range(count):
        (tmp_path / f"{i}.csv").write_text(HEADER + f"{i},purchase,u1,1.50,completed,2024-03-01 00:00:00,2024-03-01 00:00:00.000001\n")
    started, start = [], DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", lambda *args, **kw: started.append(start(*args, **kw)) or started[-1])
    state = run_folder(spark, "landing-many")
    assert ingest_landing_csv(spark, str(tmp_path), f"{state}/table", f"{state}/checkpoint").count() == count
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(started[0].runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= spark.sparkContext.defaultParallelism * 4
