"""Plain SQL statements of what the core jobs compute, for cross-checking.

Each constant is a complete DuckDB query over the landed tables registered
as views under their own names (``quote_rows``, ``index_rows``,
``landed_files``, ``sector_master``, ``market_holidays``).  They restate
the rules of :mod:`sectorpulse.plans.core` independently of Spark; the test
suite runs both and compares the rows.
"""

NUMBER = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"

_NAME_DATE = r"CAST(try_strptime(regexp_extract({c}, '_([0-9]{{8}})\.csv$', 1), '%Y%m%d') AS DATE)"


def _name_date(c: str) -> str:
    return _NAME_DATE.format(c=c)


def _date_cell(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{8}}$') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$') THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE) "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    )


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {NUMBER}) THEN CAST({c} AS DOUBLE) END"


def _round3(x: str) -> str:
    return f"(round_even(({x}) * 1000, 0) / 1000 + 0.0)"


SCAN_CTES = f"""
amap AS (
  SELECT alias, arg_min(sector, position) AS canonical FROM sector_master GROUP BY alias
),
scan AS (
  SELECT q.file_name,
         {_name_date('q.file_name')} AS trade_date,
         {_date_cell('q.quote_date')} AS quote_date,
         q.code,
         coalesce(a.canonical, q.sector) AS sector,
         CASE WHEN q.market_cap = '-' THEN 0.0 ELSE {_num("replace(q.market_cap, ',', '')")} END AS market_cap,
         coalesce({_num('q.price_change')}, 0.0) AS price_change,
         {_num('q.change_pct')} AS change_pct,
         coalesce({_num("replace(q.turnover, ',', '')")}, 0.0) AS turnover,
         coalesce({_num('q.turnover')}, 0.0) AS turnover_plain
  FROM quote_rows q LEFT JOIN amap a ON q.sector = a.alias
  WHERE NOT ends_with(q.file_name, '.part')
)"""

QUOTE_SNAPSHOT_SCAN = f"WITH {SCAN_CTES} SELECT * FROM scan"

INDEX_CTES = f"""
iscan AS (
  SELECT file_name, {_name_date('file_name')} AS trade_date, line_no, index_name,
         {_date_cell('index_date')} AS index_date, {_num('change_pct')} AS change_pct
  FROM index_rows WHERE NOT ends_with(file_name, '.part')
),
ifirst AS (
  SELECT trade_date, index_name, change_pct FROM iscan
  QUALIFY row_number() OVER (PARTITION BY trade_date, index_name ORDER BY line_no) = 1
)"""

INDEX_SNAPSHOT_SCAN = f"WITH {INDEX_CTES} SELECT file_name, trade_date, line_no, index_name, index_date, change_pct FROM iscan"

BAND_CTES = f"""
base AS (
  SELECT *, CASE WHEN market_cap < 10000 THEN 'small' WHEN market_cap < 100000 THEN 'mid'
                 WHEN market_cap < 1000000 THEN 'large' ELSE 'mega' END AS cap_band
  FROM scan WHERE sector IS NOT NULL AND sector <> '株価指数'
),
bands AS (
  SELECT trade_date, sector, cap_band,
         CAST(count(*) FILTER (WHERE price_change > 0) AS BIGINT) AS advancers,
         CAST(count(*) FILTER (WHERE NOT (price_change > 0)) AS BIGINT) AS decliners,
         {_round3("coalesce(sum(CASE WHEN change_pct IS NOT NULL AND market_cap IS NOT NULL THEN change_pct * market_cap END), 0) / greatest(coalesce(sum(market_cap), 0), 1)")} AS return_pct,
         CAST(trunc(sum(turnover_plain)) AS BIGINT) AS turnover
  FROM base GROUP BY trade_date, sector, cap_band
),
totals AS (
  SELECT trade_date, sector, CAST(sum(advancers) AS BIGINT) AS advancers,
         CAST(sum(decliners) AS BIGINT) AS decliners, CAST(sum(turnover) AS BIGINT) AS turnover
  FROM bands GROUP BY trade_date, sector
)"""

CAP_BAND_BREADTH = f"WITH {SCAN_CTES}, {BAND_CTES} SELECT * FROM bands"

SECTOR_BREADTH_TOTALS = f"WITH {SCAN_CTES}, {BAND_CTES} SELECT * FROM totals"

TURNOVER_WEIGHTED_RETURN = f"""WITH {SCAN_CTES}, {BAND_CTES}
SELECT trade_date, sector,
       coalesce(sum(return_pct * turnover), 0) / greatest(CAST(sum(turnover) AS DOUBLE), 1) AS return_pct
FROM bands GROUP BY trade_date, sector"""

INDEX_RETURN_LOOKUP = f"""WITH {SCAN_CTES}, {BAND_CTES}, {INDEX_CTES}
SELECT t.trade_date, t.sector, i.index_name IS NOT NULL AS matched,
       CASE WHEN i.index_name IS NOT NULL THEN i.change_pct ELSE 0.0 END AS return_pct
FROM totals t LEFT JOIN ifirst i ON i.trade_date = t.trade_date AND i.index_name = t.sector"""

SUMMARY_CTES = f"""{SCAN_CTES}, {BAND_CTES}, {INDEX_CTES},
total_rows AS (
  SELECT t.trade_date, t.sector, 'all' AS cap_band, t.advancers, t.decliners,
         CASE WHEN i.index_name IS NOT NULL THEN i.change_pct ELSE 0.0 END AS return_pct, t.turnover
  FROM totals t LEFT JOIN ifirst i ON i.trade_date = t.trade_date AND i.index_name = t.sector
),
ranked AS (
  SELECT *, CASE WHEN return_pct IS NOT NULL THEN
            CAST(rank() OVER (PARTITION BY trade_date ORDER BY return_pct DESC NULLS LAST) AS INTEGER) END AS return_rank
  FROM total_rows
),
summary AS (
  SELECT b.trade_date, b.sector, b.cap_band, b.advancers, b.decliners, b.return_pct, b.turnover, r.return_rank
  FROM bands b LEFT JOIN ranked r ON r.trade_date = b.trade_date AND r.sector = b.sector
  UNION ALL
  SELECT trade_date, sector, cap_band, advancers, decliners, return_pct, turnover, return_rank FROM ranked
)"""

SECTOR_SUMMARY = f"WITH {SUMMARY_CTES} SELECT * FROM summary"

ADVANCE_RATIO_HISTORY = f"""WITH {SCAN_CTES}, {BAND_CTES}
SELECT trade_date, sector, advancers, advancers + decliners AS total,
       CASE WHEN advancers + decliners <> 0 THEN advancers / (advancers + decliners) END AS advance_ratio
FROM totals"""

MEAN_BAND_RETURN = f"""WITH {SUMMARY_CTES},
mapped AS (
  SELECT s.trade_date, coalesce(a.canonical, s.sector) AS sector, s.return_pct
  FROM summary s LEFT JOIN amap a ON s.sector = a.alias
)
SELECT trade_date, sector, avg(return_pct) AS mean_return, count(*) AS rows
FROM mapped WHERE return_pct IS NOT NULL GROUP BY trade_date, sector"""

MOMENTUM_CTES = f"""{SCAN_CTES},
snaps AS (
  SELECT file_name, bool_or(contains(header, '売買代金')) AS has_turnover, {_name_date('file_name')} AS name_date
  FROM landed_files WHERE feed = 'stock' AND NOT ends_with(file_name, '.part') GROUP BY file_name
),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY name_date) AS day_no FROM snaps),
per_file AS (
  SELECT file_name, quote_date, sector, sum(turnover) AS turnover FROM scan
  WHERE quote_date IS NOT NULL AND sector IS NOT NULL AND sector <> '株価指数'
  GROUP BY file_name, quote_date, sector
),
fj AS (
  SELECT p.*, n.day_no FROM per_file p JOIN numbered n ON n.file_name = p.file_name WHERE n.has_turnover
),
kept AS (SELECT * FROM fj QUALIFY day_no = min(day_no) OVER (PARTITION BY quote_date)),
daily AS (
  SELECT quote_date AS trade_date, sector, CAST(min(day_no) AS BIGINT) AS day_no, sum(turnover) AS turnover
  FROM kept GROUP BY quote_date, sector
),
win AS (
  SELECT a.trade_date, a.sector, a.turnover, b.turnover AS bt,
         row_number() OVER (PARTITION BY a.trade_date, a.sector ORDER BY b.day_no DESC) AS rn
  FROM daily a JOIN daily b ON a.sector = b.sector AND b.day_no BETWEEN a.day_no - 19 AND a.day_no
),
means AS (
  SELECT trade_date, sector, any_value(turnover) AS turnover,
         avg(bt) FILTER (WHERE rn <= 3) AS ma_3, avg(bt) FILTER (WHERE rn <= 5) AS ma_5,
         avg(bt) FILTER (WHERE rn <= 10) AS ma_10, avg(bt) FILTER (WHERE rn <= 20) AS ma_20
  FROM win GROUP BY trade_date, sector
),
momentum AS (
  SELECT trade_date, sector, turnover, ma_3, ma_5, ma_10, ma_20,
         CASE WHEN ma_20 <> 0 THEN {_round3('ma_5 / ma_20')} END AS ratio_5_20,
         CASE WHEN ma_10 <> 0 THEN {_round3('ma_3 / ma_10')} END AS ratio_3_10
  FROM means
)"""

DAILY_TURNOVER = f"WITH {MOMENTUM_CTES} SELECT trade_date, sector, day_no, turnover FROM daily"

TURNOVER_MOMENTUM = f"WITH {MOMENTUM_CTES} SELECT * FROM momentum"

FLAGSHIP_TOP_MOMENTUM = f"""WITH {MOMENTUM_CTES}
SELECT CAST(row_number() OVER (ORDER BY ratio_5_20 DESC NULLS LAST, sector) AS INTEGER) AS place, sector, ratio_5_20
FROM momentum WHERE trade_date = (SELECT max(trade_date) FROM momentum)
ORDER BY place LIMIT 5"""
