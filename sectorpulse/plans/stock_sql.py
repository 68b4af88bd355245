"""Plain SQL statements of what the stock and signal jobs compute, for cross-checking.

As in :mod:`sectorpulse.plans.core_sql`, each constant is a complete DuckDB
query over the landed tables.
"""

from .core_sql import BAND_CTES, INDEX_CTES, MOMENTUM_CTES, NUMBER, _date_cell, _name_date, _round3


def _cell(c: str) -> str:
    plain = f"replace(q.{c}, ',', '')"
    return f"CASE WHEN regexp_matches({plain}, {NUMBER}) THEN CAST({plain} AS DOUBLE) END AS {c}"


HISTORY_CTES = f"""{MOMENTUM_CTES},
lines AS (
  SELECT {_date_cell('q.quote_date')} AS trade_date, q.code, q.name, coalesce(a.canonical, q.sector) AS sector,
         {_cell('price')}, {_cell('price_change')}, {_cell('change_pct')}, {_cell('turnover')}, {_cell('market_cap')},
         q.file_name, {_name_date('q.file_name')} AS name_date
  FROM quote_rows q LEFT JOIN amap a ON q.sector = a.alias
  WHERE NOT ends_with(q.file_name, '.part') AND q.sector IS DISTINCT FROM '株価指数'
),
history AS (
  SELECT * EXCLUDE (name_date) FROM lines WHERE trade_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY trade_date, code
    ORDER BY name_date NULLS LAST, file_name, name NULLS FIRST, sector NULLS FIRST, price NULLS FIRST,
             price_change NULLS FIRST, change_pct NULLS FIRST, turnover NULLS FIRST, market_cap NULLS FIRST) = 1
)"""

STOCK_HISTORY = f"WITH {HISTORY_CTES} SELECT * FROM history"

STOCK_MOMENTUM_CTES = f"""{HISTORY_CTES},
srows AS (
  SELECT h.trade_date, h.code, h.sector, coalesce(h.turnover, 0) AS turnover, n.day_no
  FROM history h JOIN numbered n ON n.file_name = h.file_name WHERE n.has_turnover
),
swin AS (
  SELECT a.trade_date, a.code, a.sector, a.turnover, b.turnover AS bt,
         row_number() OVER (PARTITION BY a.trade_date, a.code ORDER BY b.day_no DESC, b.turnover DESC) AS rn
  FROM srows a JOIN srows b ON a.code = b.code AND b.day_no BETWEEN a.day_no - 19 AND a.day_no
),
smeans AS (
  SELECT trade_date, code, any_value(sector) AS sector, any_value(turnover) AS turnover,
         avg(bt) FILTER (WHERE rn <= 3) AS ma_3, avg(bt) FILTER (WHERE rn <= 5) AS ma_5,
         avg(bt) FILTER (WHERE rn <= 10) AS ma_10, avg(bt) FILTER (WHERE rn <= 20) AS ma_20
  FROM swin GROUP BY trade_date, code
),
stock_momentum AS (
  SELECT *, CASE WHEN ma_20 <> 0 THEN {_round3('ma_5 / ma_20')} END AS ratio_5_20,
         CASE WHEN ma_10 <> 0 THEN {_round3('ma_3 / ma_10')} END AS ratio_3_10
  FROM smeans
)"""

STOCK_MOMENTUM = f"WITH {STOCK_MOMENTUM_CTES} SELECT * FROM stock_momentum"

_PUBLISHED = f"""{BAND_CTES}, {INDEX_CTES},
published AS (
  SELECT t.trade_date, t.sector, i.change_pct AS return_pct
  FROM totals t JOIN ifirst i ON i.trade_date = t.trade_date AND i.index_name = t.sector
  WHERE i.change_pct IS NOT NULL
)"""

STOCK_SECTOR_FIT = f"""WITH {HISTORY_CTES}, {_PUBLISHED},
pairs AS (
  SELECT h.code, p.sector, count(*) AS dates,
         CASE WHEN count(*) >= 20 AND min(h.change_pct) < max(h.change_pct) AND min(p.return_pct) < max(p.return_pct)
              THEN corr(h.change_pct, p.return_pct) END AS r
  FROM history h JOIN published p ON p.trade_date = h.trade_date
  WHERE h.change_pct IS NOT NULL AND p.sector IN (SELECT sector FROM sector_master)
  GROUP BY h.code, p.sector
),
own AS (
  SELECT code, arg_max(sector, trade_date) FILTER (WHERE sector IN (SELECT sector FROM sector_master)) AS sector
  FROM history GROUP BY code
),
best AS (
  SELECT * FROM pairs WHERE r IS NOT NULL QUALIFY row_number() OVER (PARTITION BY code ORDER BY r DESC, sector) = 1
)
SELECT o.code, o.sector, p.r AS own_correlation, b.sector AS best_sector, b.r AS best_correlation, b.dates
FROM own o LEFT JOIN pairs p ON p.code = o.code AND p.sector = o.sector
LEFT JOIN best b ON b.code = o.code"""

_PLACES = """
places AS (
  SELECT trade_date, sector, ratio_5_20,
         row_number() OVER (PARTITION BY trade_date ORDER BY ratio_5_20 DESC, sector) AS from_top,
         row_number() OVER (PARTITION BY trade_date ORDER BY ratio_5_20, sector) AS from_bottom
  FROM momentum WHERE ratio_5_20 IS NOT NULL AND sector IN (SELECT sector FROM sector_master)
)"""

MOMENTUM_SIGNAL_BACKTEST = f"""WITH {MOMENTUM_CTES}, {_PUBLISHED}, {_PLACES},
boards AS (
  SELECT 'top' AS board, trade_date, sector FROM places WHERE from_top <= 5
  UNION ALL SELECT 'bottom', trade_date, sector FROM places WHERE from_bottom <= 5
  UNION ALL SELECT 'all', trade_date, sector FROM places
),
later AS (
  SELECT b.board, b.trade_date, b.sector, p.return_pct,
         row_number() OVER (PARTITION BY b.board, b.trade_date, b.sector ORDER BY p.trade_date) AS n
  FROM boards b JOIN published p ON p.sector = b.sector AND p.trade_date > b.trade_date
),
horizons AS (SELECT unnest([3, 5, 10, 20]) AS horizon),
picks AS (
  SELECT board, horizon, 100 * (product(1 + return_pct / 100) - 1) AS forward
  FROM later JOIN horizons ON n <= horizon
  GROUP BY board, trade_date, sector, horizon HAVING count(*) = horizon
)
SELECT a.board, h.horizon, count(p.forward) AS picks, avg(p.forward) AS mean_return,
       avg(CASE WHEN p.forward > 0 THEN 1.0 WHEN p.forward IS NOT NULL THEN 0.0 END) AS hit_rate
FROM (SELECT unnest(['top', 'bottom', 'all']) AS board) a CROSS JOIN horizons h
LEFT JOIN picks p ON p.board = a.board AND p.horizon = h.horizon
GROUP BY a.board, h.horizon"""

INFLOW_SPELLS = f"""WITH {STOCK_MOMENTUM_CTES}, {_PUBLISHED}, {_PLACES},
dates AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS date_no FROM (SELECT DISTINCT trade_date FROM momentum)),
board AS (
  SELECT p.*, date_no - row_number() OVER (PARTITION BY sector ORDER BY p.trade_date) AS run
  FROM places p JOIN dates d ON d.trade_date = p.trade_date WHERE from_top <= 5
),
spells AS (
  SELECT sector, run, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS days, max(ratio_5_20) AS peak_ratio
  FROM board GROUP BY sector, run
),
excess AS (
  SELECT b.sector, b.run, m.code, sum(m.turnover - m.ma_20) AS excess
  FROM board b JOIN stock_momentum m ON m.sector = b.sector AND m.trade_date = b.trade_date
  GROUP BY b.sector, b.run, m.code HAVING sum(m.turnover - m.ma_20) > 0
  QUALIFY row_number() OVER (PARTITION BY b.sector, b.run ORDER BY excess DESC, m.code) <= 5
)
SELECT s.sector, s.start_date, s.end_date, s.days, s.peak_ratio, s.end_date = (SELECT max(trade_date) FROM dates) AS running,
       (SELECT 100 * (product(1 + p.return_pct / 100) - 1) FROM published p
        WHERE p.sector = s.sector AND p.trade_date BETWEEN s.start_date AND s.end_date) AS return_pct,
       coalesce((SELECT list(e.code ORDER BY e.excess DESC, e.code) FROM excess e
                 WHERE e.sector = s.sector AND e.run = s.run), []) AS drivers
FROM spells s"""
