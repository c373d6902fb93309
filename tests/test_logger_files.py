"""Loading logger files with differing headers. The files are made up for the test."""

from __future__ import annotations

from datetime import datetime

from wattline.sources.logger_files import file_headers, load_logger_files

FILES = {
    1: "date,Usage_kWh,CO2(tCO2),WeekStatus,Day_of_week,Load_Type\n"
       "01/02/2018 00:15,3.5,0.1,Weekday,Thursday,light_load\n,NA,,Weekday,Thursday,\n",
    2: 'Load_Type, USAGE_KWH ,Day of week,Week.Status,date,note\n'
       ' Medium_Load,7,Friday,Weekday,2/2/2018 1:30,"two\nlines, one field"\n',
    3: "date,Usage_kWh,usage.kwh,WeekStatus,Day_of_week,Load_Type\n01/02/2018 00:15,1,2,a,b,c\n",
    4: "date,Usage_kWh,WeekStatus,Load_Type\n01/02/2018 00:15,1,a,c\n",
    5: "date,WeekStatus,Day_of_week,Load_Type\n01/02/2018 00:15,a,b,c\n31/02/2018 00:15,a,b,c\n",
}


def test_files_load_by_their_own_headers(spark, tmp_path):
    for upload, text in FILES.items():
        folder = tmp_path / "files" / f"upload_id={upload}"
        folder.mkdir(parents=True)
        (folder / "readings.csv").write_text(text)
    uploads = spark.createDataFrame([(i, 10 * i) for i in FILES], "upload_id long, meter_id long")
    load = load_logger_files(spark, str(tmp_path / "files"), uploads, str(tmp_path / "table"))
    assert sorted(map(tuple, load.table.collect()), key=str) == sorted([
        (1, 10, datetime(2018, 2, 1, 0, 15), 3.5, 0.1, None, "Light_Load"),
        (1, 10, None, None, None, None, None),
        (2, 20, datetime(2018, 2, 2, 1, 30), 7.0, None, None, "Medium_Load")], key=str)
    assert dict(map(tuple, load.set_aside.collect())) == {
        3: "names a column twice", 4: "lacks day_of_week", 5: "not a real time: 31/02/2018 00:15"}


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    for upload in range(300):
        folder = tmp_path / f"upload_id={upload}"
        folder.mkdir()
        (folder / "readings.csv").write_text(FILES[1])
    spark.sparkContext.setJobGroup("listing", "")
    headers = file_headers(spark, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert headers.where("reason IS NULL").count() == 300
