"""Fields that appear or change their type, over made-up files."""

import os
from tillstream.plans import stream_jobs
from tillstream.streaming.queries import AVAILABLE_NOW, run_to_end

FILES = {
    "b.json": ['{"id": 1, "total": 5, "at": {"city": null}}', "", "{junk", "[1]", '{"id": 2, "n": NaN}'],
    "a.json": ['{"id": 3, "total": 5.0, "items": [{"code": "x"}, {"code": "y", "qty": 1}]}', '{"ID": true}\r'],
    "c.json": ['{"id": 1, "total": 7, "at": {"city": null}}'],
    "d.json": ['{"id": "4", "total": 1e3, "at": {"city": "Oslo"}, "items": [[1, 2.5]]}'],
}
CHANGES = {
    ("b.json", "id", None, "bigint"), ("b.json", "total", None, "bigint"), ("b.json", "at", None, "struct"),
    ("a.json", "total", "bigint", "double"), ("a.json", "items", None, "array"), ("a.json", "items.element", None, "struct"),
    ("a.json", "items.element.code", None, "string"), ("a.json", "items.element.qty", None, "bigint"), ("a.json", "ID", None, "boolean"),
    ("d.json", "id", "bigint", "string"), ("d.json", "at.city", None, "string"),
    ("d.json", "items.element", "struct", "string"), ("d.json", "items.element.element", None, "double"),
}


def test_each_change_names_its_file_whatever_the_batches(spark, tmp_path):
    for number, per_batch in enumerate((1, 3, 10)):
        root = f"{tmp_path}/{number}"
        os.makedirs(f"{root}/in")
        for half in (0, 1):
            for i, (name, lines) in list(enumerate(FILES.items()))[2 * half : 2 * half + 2]:
                with open(f"{root}/in/{name}", "w") as file:
                    file.write("\n".join(lines))
                os.utime(f"{root}/in/{name}", (1_000_000 + i, 1_000_000 + i))
            run_to_end(stream_jobs.schema_drift_job(spark, f"{root}/in", f"{root}/out", f"{root}/checkpoint", AVAILABLE_NOW, per_batch))
        found = spark.read.parquet(f"{root}/out/changes").select("file_name", "field", "old_type", "new_type").collect()
        assert sorted(map(tuple, found), key=str) == sorted(CHANGES, key=str)
