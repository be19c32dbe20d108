"""For each of very many series, the one that moves most like it.

Every pair of series is compared over the moments that both have. The series are
dealt into blocks, and each pair of blocks is a task of its own: a few products
of its two matrices give the sums behind all correlations between them. So no
task holds more than two blocks, however many series there are, and for every
series only the best candidates leave the task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.operators.correlation import MIN_OVERLAP

BLOCK_SERIES = 1000
TIE = 1e-9  # coefficients this close to the greatest count as equal to it


def closest_peers(points: DataFrame, min_overlap: int = MIN_OVERLAP, block_series: int = BLOCK_SERIES) -> DataFrame:
    """Per ``series`` of ``points(series, moment, value)``, which has a value at most
    once a moment: the ``peer`` with the greatest Pearson ``correlation`` over
    their common moments (ties: the smallest), and their number ``shared``.

    Two series are compared when they share ``min_overlap`` moments or more and
    both vary on these. A series without such another one has no row.
    """
    # Deviations from the series' own mean keep the sums small.
    centred = F.col("value") - F.avg("value").over(Window.partitionBy("series"))
    rows = points.withColumn("value", centred).groupBy("series").agg(F.collect_list(F.struct("moment", "value")).alias("points"))
    blocks = max(1, -(-points.select(F.count_distinct("series")).first()[0] // block_series))
    own = F.pmod(F.xxhash64("series"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = rows.select(own.alias("own"), other.alias("other"), "series", "points").select(
        F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "series", "points.moment", "points.value"
    )

    # Defined here so Spark ships it to the Python workers by value.
    def best(tile):
        """For both blocks of a tile, each series' candidates in the other one."""
        import numpy as np
        import pandas as pd

        tile = tile.sort_values("series")
        moments, column = np.unique(np.concatenate(tile["moment"].to_list()), return_inverse=True)
        row = np.repeat(np.arange(len(tile)), tile["moment"].map(len))
        values, known = np.zeros((len(tile), len(moments))), np.zeros((len(tile), len(moments)))
        values[row, column], known[row, column] = np.concatenate(tile["value"].to_list()), 1.0
        names, sides = tile["series"].to_numpy(), tile["own"].to_numpy()
        low, high = sides == tile["a"].iloc[0], sides == tile["b"].iloc[0]
        found = []
        for x, y in [(low, high)] if low.all() else [(low, high), (high, low)]:
            n = known[x] @ known[y].T
            sx, sy = values[x] @ known[y].T, known[x] @ values[y].T
            sxx, syy = n * (values[x] ** 2 @ known[y].T), n * (known[x] @ (values[y] ** 2).T)
            vx, vy = sxx - sx * sx, syy - sy * sy
            compared = (n >= min_overlap) & (vx > 1e-12 * sxx) & (vy > 1e-12 * syy) & (names[x][:, None] != names[y])
            product = np.sqrt(np.where(compared, vx, 1.0)) * np.sqrt(np.where(compared, vy, 1.0))
            r = np.where(compared, np.clip((n * (values[x] @ values[y].T) - sx * sy) / product, -1, 1), -2.0)
            # Peers are in ascending order: one that no smaller peer reaches may win a tie elsewhere.
            before = np.maximum.accumulate(np.hstack([np.full((len(r), 1), -2.0), r[:, :-1]]), axis=1)
            i, j = np.nonzero((r > before) & (r >= r.max(axis=1, keepdims=True) - TIE))
            found.append(pd.DataFrame({"series": names[x][i], "peer": names[y][j], "correlation": r[i, j], "shared": n[i, j].astype("int64")}))
        return pd.concat(found)

    kind = dict(points.dtypes)["series"]
    candidates = dealt.groupBy("a", "b").applyInPandas(best, f"series {kind}, peer {kind}, correlation double, shared bigint")
    greatest = F.max("correlation").over(Window.partitionBy("series"))
    equal = candidates.withColumn("_greatest", greatest).where(F.col("correlation") >= F.col("_greatest") - TIE)
    return equal.groupBy("series").agg(F.min(F.struct("peer", "correlation", "shared")).alias("best")).select("series", "best.*")


def closest_peers_sql(points_sql: str) -> str:
    return f"""
WITH p AS ({points_sql}),
c AS (SELECT a.series, b.series AS peer, corr(a.value, b.value) AS correlation, count(*) AS shared
      FROM p a JOIN p b ON a.moment = b.moment AND a.series <> b.series GROUP BY ALL
      HAVING count(*) >= {MIN_OVERLAP} AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)),
m AS (SELECT *, max(correlation) OVER (PARTITION BY series) AS greatest FROM c)
SELECT series, min(peer) AS peer, arg_min(correlation, peer) AS correlation, arg_min(shared, peer) AS shared
FROM m WHERE correlation >= greatest - {TIE} GROUP BY series
"""
