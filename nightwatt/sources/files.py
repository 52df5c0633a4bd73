"""Single text files written by many tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_csv_file(df: DataFrame, file: str, options: dict, observe: dict[str, Column]) -> dict:
    """Write ``df`` as one CSV file with a header line; returns ``_rows`` and what was observed.

    Tasks write their rows in parallel to a folder beside the file. Its parts are then joined
    in the order of their names, as bytes, a buffer at a time, without parsing a row again.
    The file gets its name when it is complete, and the parts are removed.
    """
    spark = df.sparkSession
    folder = f"{file}.{uuid.uuid4().hex[:8]}.parts"
    seen = Observation(f"write_{uuid.uuid4().hex[:12]}")
    watched = df.observe(seen, F.count(F.lit(1)).alias("_rows"), *[c.alias(name) for name, c in observe.items()])
    watched.write.mode("errorifexists").options(**options).csv(folder)

    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(conf)
    joined = path(f"{folder}/joined")
    out = fs.create(joined, False)
    out.write(bytearray((options["sep"].join(df.columns) + options["lineSep"]).encode()))
    for part in sorted(str(f.getPath()) for f in fs.listStatus(path(folder)) if f.getPath().getName().startswith("part-")):
        rows = fs.open(path(part))
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(rows, out, 1 << 20, False)
        rows.close()
    out.close()
    if not fs.rename(joined, path(file)):
        raise OSError(f"{file} could not be given its name")
    fs.delete(path(folder), True)
    return dict(seen.get)
