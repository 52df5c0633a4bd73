"""Equipment ids that differ by one keystroke.

Two texts are one edit apart if removing one character from one gives the other, or if
removing the character at the same place from both gives the same text. An index of all ids
with a character removed turns the search into one join on equal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatt.functions.text import loose_key


def with_one_removed(text: str) -> Column:
    """The text without its first, without its second, ... without its last character."""
    rest = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.length(text))))
    return F.when(F.length(text) > 0, rest).otherwise(F.array().cast("array<string>"))


def one_edit_apart(ids: DataFrame, others: DataFrame, column: str, other: str) -> DataFrame:
    """All distinct pairs (column, other) exactly one inserted, removed or replaced character
    apart. Both inputs hold distinct texts; ``ids`` should be the smaller one.

    Each of ``others`` is held once as it is, at place 0, and once without the character at
    each place. The lists are many times larger than Spark expects from the inputs, so the
    join is told to shuffle them; it would send them to every executor otherwise.
    """
    held = others.select(other, F.posexplode(F.concat(F.array(other), with_one_removed(other))).alias("at", "rest"))
    looks = lambda at, rest: F.struct(at.cast("int").alias("at"), rest.alias("rest"))
    replaced = F.transform(with_one_removed(column), lambda rest, i: looks(i + 1, rest))
    too_long = F.transform(with_one_removed(column), lambda rest: looks(F.lit(0), rest))
    too_short = F.transform(F.sequence(F.lit(1), F.length(column) + 1), lambda i: looks(i, F.col(column)))
    sought = ids.select(column, F.explode(F.concat(replaced, too_long, too_short)).alias("look")).select(column, "look.*")
    return (sought.hint("shuffle_hash").join(held, ["at", "rest"]).where(F.col(column) != F.col(other))
            .select(column, other).distinct())


def mistyped_equipment_matches(active: DataFrame, connections: DataFrame, equipment: DataFrame) -> DataFrame:
    """Equipment records that an active connection may have meant where its own equipment is
    not on record, and whether any connection names them. The records and the connected ids
    grow with the tables, so their joins are merges, whatever size their files suggest."""
    records = equipment.withColumn("_record", loose_key("equipment_id"))
    known = records.select("_record").where("_record IS NOT NULL").distinct()
    unknown = (active.select(loose_key("equipment_id").alias("equipment_key")).where("equipment_key IS NOT NULL").distinct()
               .join(known.hint("merge"), F.col("equipment_key") == F.col("_record"), "left_anti"))
    connected = connections.select(loose_key("equipment_id").alias("_record")).distinct().withColumn("_connected", F.lit(True))
    return (one_edit_apart(unknown, known, "equipment_key", "_record")
            .join(records.hint("merge"), "_record").join(connected.hint("merge"), "_record", "left")
            .select("equipment_key", F.col("equipment_id").alias("candidate_id"), "equip_class",
                    F.coalesce("_connected", F.lit(False)).alias("candidate_connected")))
