"""The whole study against SQL, and a rerun that writes nothing."""

import os

from courtside.plans import clusters, model
from courtside.plans.seasons import SCREEN_SQL
from courtside.plans.shots import CLEAN_SHOT_GROUPS_SQL


def _years_sql(recovered):
    """Shots of each year by stage; ``recovered`` is the SQL list of recovered ids and names."""
    complete = " AND ".join(f"f.{c} IN ({', '.join(repr(v) for v in values.values())})" for c, values in model.RECODED.items())
    return CLEAN_SHOT_GROUPS_SQL + ", " + SCREEN_SQL + f""",
found(player_id, name) AS (VALUES {recovered}),
filled AS (SELECT g.* REPLACE (coalesce(g.player, f.name) AS player), f.name IS NOT NULL AS recovered
           FROM clean_groups g LEFT JOIN (SELECT * FROM found WHERE player_id NOT IN (SELECT player_id FROM players)) f USING (player_id)
           WHERE season_type = 'Reg Season'),
matches AS (SELECT year, player, count(*) AS lines, count(pos) AS positions FROM qualified GROUP BY ALL)
SELECT f.year, sum(shots)::BIGINT AS shots, sum(CASE WHEN player IS NULL THEN 0 ELSE shots END)::BIGINT AS named,
       sum(CASE WHEN recovered THEN shots ELSE 0 END)::BIGINT AS recovered, sum(CASE WHEN lines > 0 THEN shots ELSE 0 END)::BIGINT AS matched,
       sum(CASE WHEN {complete} AND quarter IS NOT NULL THEN shots * coalesce(positions, 0) ELSE 0 END)::BIGINT AS model_rows
FROM filled f LEFT JOIN matches USING (year, player) GROUP BY f.year"""


def _times(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, found in os.walk(folder.removeprefix("file:")) for f in found}


def test_archetype_rates(spark):
    rows = [(1, "3", "7", "Make", 3), (1, "3", "7", "Miss", 1), (1, "1", None, "Miss", 4), (None, "3", "7", "Make", 2)]
    shots = spark.createDataFrame(rows, "first_stat_id long, attempt_type string, close_def_dist string, result string, shots long")
    assert {tuple(r) for r in clusters.archetype_rates(shots).collect()} == {
        (1, "3", "7", 4, 3, 0.75, 0.5), (1, "1", None, 4, 0, 0.0, 0.5), (None, "3", "7", 2, 2, 1.0, 1.0)}
