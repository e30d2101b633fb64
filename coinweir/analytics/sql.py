"""What the analyses return, stated in plain DuckDB SQL over the collected tables. Tests compare the two."""

from coinweir.functions.sql import (
    finite_or_null,
    iso_date,
    fear_greed_band,
    nanos_to_timestamp,
    qualify_latest_per_key,
    parse_double,
    reading_time,
    time_text,
    to_utc,
)
from coinweir.schemas import FUNDS
from coinweir.sources.sql import FLOW_LINES_CTE

ARTICLES = f"""
articles AS (
    SELECT url, source, topics, ticker_sentiment, {finite_or_null("overall_sentiment_score")} AS overall,
        {time_text("time_published")} AS time, time::DATE AS day
    FROM news_articles WHERE url IS NOT NULL {qualify_latest_per_key("url")}),
mentions AS (
    SELECT url, source, time, day, e.ticker, {parse_double("e.ticker_sentiment_score")} AS score,
        {parse_double("e.relevance_score")} AS relevance
    FROM (SELECT *, unnest(ticker_sentiment) AS e, generate_subscripts(ticker_sentiment, 1) AS place FROM articles)
    WHERE e.ticker IS NOT NULL QUALIFY place = min(place) OVER (PARTITION BY url, e.ticker))"""

READINGS = f"""
readings AS (
    SELECT {reading_time()} AS time, time::DATE AS day, try_cast(value AS INT) AS value FROM fear_greed_readings
    WHERE time IS NOT NULL AND value BETWEEN 0 AND 100 {qualify_latest_per_key("time")}),
moods AS (SELECT day, arg_max(value, time) AS mood, {fear_greed_band("mood")} AS band FROM readings GROUP BY day)"""

SNAPSHOTS = f"""
snapshots AS (SELECT *, {time_text("last_update")} AS time, time::DATE AS day FROM index_snapshots),
levels AS (
    SELECT time, day, arg_max(value, fetch_id) AS value FROM snapshots
    WHERE time IS NOT NULL AND {finite_or_null("value")} > 0 GROUP BY time, day),
closes AS (SELECT day, arg_max(value, time) AS close FROM levels GROUP BY day),
index_returns AS (
    SELECT today.*, today.close / yesterday.close - 1 AS daily_return
    FROM closes AS today LEFT JOIN closes AS yesterday ON yesterday.day = today.day - 1)"""

_COINS = f"coins AS (SELECT * FROM coin_records WHERE id IS NOT NULL {qualify_latest_per_key('id')})"

_TOTALS = f"""
totals AS (
    SELECT * REPLACE ({iso_date("trade_date")} AS trade_date), {finite_or_null("total_net_inflow")} AS inflow FROM etf_totals),
inflows AS (FROM totals WHERE trade_date IS NOT NULL AND inflow IS NOT NULL {qualify_latest_per_key("trade_date")})"""

_FLOWS = f"""{FLOW_LINES_CTE},
flows AS (
    SELECT "Date" AS trade_date, * FROM flow_lines
    QUALIFY row_number() OVER (PARTITION BY "Date" ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1)"""

INDEX_DAILY_BARS = f"""
WITH {SNAPSHOTS}
SELECT day, arg_min(value, time) AS open, max(value) AS high, min(value) AS low, arg_max(value, time) AS close,
    count(*) AS tick_count, max(time) AS close_time
FROM levels GROUP BY day"""

INDEX_RISK_SERIES = f"""
WITH {SNAPSHOTS}
SELECT *, stddev_samp(daily_return) OVER (ORDER BY day RANGE INTERVAL 29 DAY PRECEDING) * sqrt(365) AS volatility_30,
    max(close) OVER (ORDER BY day) AS peak, close / peak - 1 AS drawdown
FROM index_returns"""

INDEX_MEMBERSHIP_CHANGES = f"""
WITH {SNAPSHOTS},
baskets AS (
    FROM snapshots WHERE time IS NOT NULL AND list_count(constituents) > 0
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY time DESC, fetch_id DESC) = 1),
members AS (
    SELECT day AS held_on, c.id AS coin_id, max({finite_or_null("c.weight")}) AS weight
    FROM (SELECT day, unnest(constituents) AS c FROM baskets) WHERE c.id IS NOT NULL GROUP BY ALL),
steps AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM baskets QUALIFY previous_day IS NOT NULL),
later AS (SELECT day, coin_id, previous_day, 'entered' AS change, weight FROM steps JOIN members ON held_on = day),
earlier AS (SELECT day, coin_id, previous_day, 'left' AS change, weight
    FROM steps JOIN members ON held_on = previous_day)
SELECT * FROM later ANTI JOIN earlier USING (day, coin_id)
UNION ALL SELECT * FROM earlier ANTI JOIN later USING (day, coin_id)"""

INDEX_CONCENTRATION = f"""
WITH {SNAPSHOTS},
weights AS (
    SELECT fetch_id, time, c.id, max(c.weight) AS weight FROM (SELECT *, unnest(constituents) AS c FROM snapshots)
    WHERE c.id IS NOT NULL AND {finite_or_null("c.weight")} > 0 GROUP BY ALL),
shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY fetch_id) AS share,
        row_number() OVER (PARTITION BY fetch_id ORDER BY weight DESC, id) AS place
    FROM weights)
SELECT fetch_id, time AS last_update, count(*)::INT AS coin_count, arg_min(id, place) AS top_coin_id,
    max(share) AS top_share, sum(share) FILTER (place <= 10) AS top10_share, sum(share * share) AS hhi
FROM shares GROUP BY ALL"""

COIN_MONTHLY_WEIGHTS = f"""
WITH {SNAPSHOTS},
kept AS (FROM snapshots WHERE time IS NOT NULL QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY time)),
weights AS (
    SELECT time, c.id, max(c.weight) AS weight FROM (SELECT time, unnest(constituents) AS c FROM kept)
    WHERE c.id IS NOT NULL AND isfinite(c.weight) GROUP BY ALL)
SELECT id AS coin_id, date_trunc('month', time)::DATE AS month, count(*) AS snapshot_count, avg(weight) AS avg_weight,
    min(weight) AS min_weight, max(weight) AS max_weight, min(place)::INT AS best_rank,
    arg_max(weight, time) AS last_weight
FROM (SELECT *, rank() OVER (PARTITION BY time ORDER BY weight DESC) AS place FROM weights) GROUP BY ALL"""

INDEX_MOVE_ATTRIBUTION = f"""
WITH counted AS (
    SELECT fetch_id, time, value, c.id AS coin_id, max(c.weight) AS weight
    FROM (SELECT *, {time_text("last_update")} AS time, unnest(constituents) AS c FROM index_snapshots)
    WHERE time IS NOT NULL AND {finite_or_null("value")} > 0 AND c.id IS NOT NULL AND {finite_or_null("c.weight")} > 0 GROUP BY ALL),
held AS (
    SELECT time::DATE AS day, coin_id, value, value * weight / sum(weight) OVER (PARTITION BY fetch_id) AS points
    FROM counted QUALIFY rank() OVER (PARTITION BY time::DATE ORDER BY time DESC, fetch_id DESC) = 1),
earlier AS (SELECT * REPLACE (day + 1 AS day) FROM held)
SELECT day, coin_id, if(a.points IS NULL, 'entered', if(b.points IS NULL, 'left', 'held')) AS membership,
    coalesce(a.points, 0) AS previous_points, coalesce(b.points, 0) AS points,
    (coalesce(b.points, 0) - coalesce(a.points, 0)) / base AS contribution
FROM earlier a FULL JOIN held b USING (day, coin_id) JOIN (SELECT DISTINCT day, value AS base FROM earlier) USING (day)
WHERE day IN (SELECT day FROM held)"""

INDEX_TAG_EXPOSURE = f"""
WITH holdings AS (
    SELECT id, {nanos_to_timestamp("last_update", 1_000_000)} AS time, max(weight) AS weight FROM index_lake
    WHERE id IS NOT NULL AND isfinite(weight) AND last_update IS NOT NULL GROUP BY ALL),
metadata AS (
    SELECT id, {to_utc("fetched_at")} AS time, list_distinct(list_filter(tags, lambda tag: tag <> '')) AS known
    FROM coin_records {qualify_latest_per_key("id, fetched_at")})
SELECT time AS last_update, tag, count(*) AS coin_count, sum(weight) AS total_weight
FROM (SELECT holdings.time, weight, unnest(if(len(known) > 0, known, ['(none)'])) AS tag
    FROM holdings ASOF LEFT JOIN metadata USING (id, time))
GROUP BY ALL"""

FEAR_GREED_DAILY_TREND = f"""
WITH {READINGS},
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM readings),
ranges AS (
    SELECT day, count(value) AS reading_count, min(value) AS low, max(value) AS high
    FROM calendar LEFT JOIN readings USING (day) GROUP BY day)
SELECT ranges.*, mood AS close, avg(mood) OVER (ORDER BY ranges.day ROWS 6 PRECEDING) AS avg_7
FROM ranges ASOF JOIN moods USING (day)"""

FEAR_GREED_REGIMES = f"""
WITH {READINGS},
marked AS (SELECT *, (day - 1, band) IS DISTINCT FROM lag((day, band)) OVER (ORDER BY day) AS opens FROM moods)
SELECT min(day) AS start_day, max(day) AS end_day, band, count(*)::INT AS day_count, min(mood) AS low, max(mood) AS high
FROM (SELECT *, sum(opens::INT) OVER (ORDER BY day) AS run FROM marked) GROUP BY run, band"""

FEAR_GREED_FORWARD_RETURNS = f"""
WITH {READINGS}, {SNAPSHOTS},
starts AS (SELECT day, band, close, unnest([1, 7, 30]) AS horizon_days FROM moods JOIN closes USING (day)),
moves AS (
    SELECT band, horizon_days, closes.close / starts.close - 1 AS move
    FROM starts JOIN closes ON closes.day = starts.day + horizon_days)
SELECT band, horizon_days, count(*) AS day_count, avg(move) AS avg_return, median(move) AS median_return,
    avg((move > 0)::INT) AS up_share
FROM moves GROUP BY ALL"""

ETF_TOTALS_REVISIONS = f"""
WITH {_TOTALS},
statements AS (FROM totals WHERE trade_date IS NOT NULL AND inflow IS NOT NULL {qualify_latest_per_key("trade_date, fetched_at")}),
steps AS (SELECT *, lag(inflow) OVER (PARTITION BY trade_date ORDER BY fetched_at) AS old_inflow FROM statements)
SELECT trade_date, (row_number() OVER (PARTITION BY trade_date ORDER BY fetched_at))::INT AS revision_no,
    {to_utc("fetched_at")} AS revised_at, old_inflow, inflow AS new_inflow,
    (revised_at::DATE - trade_date)::INT AS days_after
FROM steps WHERE inflow <> old_inflow"""

ETF_CUMULATIVE_CHECK = f"""
WITH {_TOTALS},
days AS (
    SELECT *, {finite_or_null("cum_net_inflow")} AS cumulative FROM totals WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, trade_date ORDER BY item_no DESC) = 1)
SELECT fetch_id, trade_date, lag(trade_date) OVER response AS previous_date, total_net_inflow, cum_net_inflow,
    round(cumulative - lag(cumulative) OVER response - inflow, 2) AS gap
FROM days WINDOW response AS (PARTITION BY fetch_id ORDER BY trade_date) QUALIFY abs(gap) > 1"""

ETF_FLOW_RECONCILIATION = f"""
WITH {_TOTALS}, {_FLOWS},
from_files AS (
    SELECT trade_date, round(coalesce(list_sum([{", ".join(FUNDS)}]), 0), 6) AS fund_sum, Total AS stated_total
    FROM flows)
SELECT trade_date, fund_sum, stated_total, inflow / 1e6 AS feed_total,
    CASE WHEN fund_sum IS NULL THEN 'feed_only' WHEN inflow IS NULL THEN 'file_only'
        WHEN stated_total IS NULL OR abs(round(stated_total - fund_sum, 6)) > 0.05 THEN 'bad_file_total'
        WHEN abs(round(feed_total - fund_sum, 6)) > 0.05 THEN 'mismatch' ELSE 'match' END AS status
FROM from_files FULL JOIN inflows USING (trade_date)"""

ETF_FUND_FLOW_TRENDS = f"""
WITH {_FLOWS},
series AS (SELECT fund, trade_date, flow FROM flows UNPIVOT (flow FOR fund IN ({", ".join(FUNDS)}))),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY fund ORDER BY trade_date)
        - row_number() OVER (PARTITION BY fund, sign(flow) ORDER BY trade_date) AS run
    FROM series)
SELECT fund, trade_date, flow, round(sum(flow) OVER (PARTITION BY fund ORDER BY trade_date), 6) AS cum_flow,
    round(sum(flow) OVER (PARTITION BY fund ORDER BY trade_date ROWS 4 PRECEDING), 6) AS flow_5,
    (sign(flow) * row_number() OVER (PARTITION BY fund, sign(flow), run ORDER BY trade_date))::INT AS streak
FROM runs"""

TICKER_DAILY_SENTIMENT = f"""
WITH {ARTICLES}
SELECT ticker, day, count(*) AS mention_count, avg(score) AS avg_score,
    sum(score * relevance) FILTER (relevance > 0) / sum(relevance) FILTER (relevance > 0 AND score IS NOT NULL)
        AS weighted_score,
    count(*) FILTER (score >= 0.15) AS bullish_count, count(*) FILTER (score <= -0.15) AS bearish_count
FROM mentions WHERE time IS NOT NULL GROUP BY ALL"""

TICKER_ROLLING_SENTIMENT = f"""
WITH {ARTICLES}
SELECT ticker, url, time AS time_published, score, count(*) OVER day_before AS prior_count,
    round(avg(score) OVER day_before, 12) AS prior_avg_score
FROM mentions WHERE time IS NOT NULL
WINDOW day_before AS (PARTITION BY ticker ORDER BY epoch_ms(time) RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING)"""

TOPIC_WEEKLY_SHARE = f"""
WITH {ARTICLES},
weekly AS (
    SELECT *, date_trunc('week', time)::DATE AS week_start, count(*) OVER (PARTITION BY week_start) AS week_total
    FROM articles WHERE time IS NOT NULL)
SELECT week_start, topic, count(*) AS article_count, count(*) / max(week_total) AS share, avg(overall) AS avg_sentiment,
    (rank() OVER (PARTITION BY week_start ORDER BY count(*) DESC))::INT AS week_rank
FROM (SELECT *, unnest(list_distinct(list_transform(topics, lambda e: e.topic))) AS topic FROM weekly)
GROUP BY week_start, topic"""

SOURCE_SENTIMENT_BIAS = f"""
WITH {ARTICLES},
compared AS (
    SELECT source, score, score - avg(score) OVER (PARTITION BY ticker, day ORDER BY source
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS difference
    FROM mentions WHERE time IS NOT NULL AND score IS NOT NULL AND source IS NOT NULL)
SELECT source, count(*) AS mention_count, avg(score) AS avg_score, count(difference) AS compared_count,
    round(avg(difference), 12) AS bias
FROM compared GROUP BY source"""

NEWS_MENTION_SPIKES = f"""
WITH {ARTICLES},
days AS (
    SELECT ticker, day, count(*) AS mention_count, count(DISTINCT source) AS source_count
    FROM mentions WHERE time IS NOT NULL GROUP BY ALL),
baselines AS (
    SELECT *, (SELECT coalesce(sum(mention_count), 0)::BIGINT FROM days AS earlier
        WHERE earlier.ticker = days.ticker AND earlier.day BETWEEN days.day - 28 AND days.day - 1) AS baseline_count
    FROM days WHERE mention_count >= 5)
SELECT ticker, day, mention_count, baseline_count, 28 * mention_count / nullif(baseline_count, 0) AS ratio, source_count
FROM baselines WHERE 28 * mention_count >= 3 * baseline_count"""

TICKER_CO_MENTIONS = f"""
WITH {ARTICLES}, counted AS (SELECT url, ticker, count(*) OVER (PARTITION BY ticker) AS total FROM mentions)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS pair_count, a.total AS count_a, b.total AS count_b,
    count(*) / (a.total + b.total - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT url) FROM mentions) / (a.total * b.total) AS lift
FROM counted AS a JOIN counted AS b ON a.url = b.url AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.total, b.total HAVING count(*) >= 2"""

TICKER_INFLUENCE_RANK = f"""
WITH RECURSIVE {ARTICLES},
links AS MATERIALIZED (
    SELECT a.ticker, b.ticker AS other, count(*) AS weight
    FROM mentions AS a JOIN mentions AS b ON a.url = b.url AND a.ticker <> b.ticker GROUP BY ALL),
nodes AS MATERIALIZED (
    SELECT ticker, count(*) AS neighbour_count, sum(weight)::BIGINT AS link_weight, count(*) OVER () AS n
    FROM links GROUP BY ticker),
ranks(step, ticker, score) AS (
    SELECT 0, ticker, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, other, 0.15::DOUBLE / n + 0.85 * sum(score * weight / link_weight)
    FROM ranks JOIN nodes USING (ticker) JOIN links USING (ticker) WHERE step < 20 GROUP BY step, other, n)
SELECT ticker, neighbour_count, link_weight, score FROM nodes JOIN ranks USING (ticker) WHERE step = 20"""

COIN_CONTRACT_ADDRESSES = f"""
WITH {_COINS}
SELECT id AS coin_id, place::INT AS place, symbol, e.contract_address AS address, e.platform.name AS platform_name,
    e.platform.coin.id AS platform_coin_id, e.platform.coin.symbol AS platform_symbol,
    (e.contract_address = platform.token_address) IS TRUE AS is_primary
FROM (SELECT *, unnest(contract_address) AS e, generate_subscripts(contract_address, 1) AS place FROM coins)
WHERE e IS NOT NULL"""

COIN_PLATFORM_LINEAGE = f"""
WITH RECURSIVE {_COINS},
hosted AS MATERIALIZED (
    SELECT coin.id, coin.platform.id AS host_text, host.id AS host_id
    FROM coins AS coin LEFT JOIN coins AS host ON host.id::VARCHAR = coin.platform.id),
chains(id, is_base, root, depth) AS (
    SELECT id, host_text IS NULL, id, 0 FROM hosted WHERE host_id IS NULL
    UNION ALL
    SELECT hosted.id, is_base, root, depth + 1 FROM hosted JOIN chains ON host_id = chains.id)
SELECT id AS coin_id, host_id,
    CASE WHEN is_base THEN 'resolved' WHEN NOT is_base THEN 'broken' ELSE 'cycle' END AS status,
    CASE WHEN is_base THEN root END AS base_id, CASE WHEN is_base THEN depth END AS depth
FROM hosted LEFT JOIN chains USING (id)"""

COIN_IDENTITY_GROUPS = """
WITH RECURSIVE listings AS MATERIALIZED (
    SELECT DISTINCT id, e.platform.coin.id AS chain,
        translate(trim(e.contract_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT id, unnest(contract_address) AS e FROM coin_records) WHERE id IS NOT NULL AND address <> ''),
links AS MATERIALIZED (SELECT DISTINCT a.id, b.id AS other
    FROM listings AS a JOIN listings AS b USING (chain, address)),
reach(coin_id, member) AS (
    SELECT id, id FROM coin_records WHERE id IS NOT NULL
    UNION
    SELECT coin_id, other FROM reach JOIN links ON id = member)
SELECT coin_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY coin_id"""

COIN_NEWS_COVERAGE = f"""
WITH {ARTICLES}, {_COINS},
owners AS (
    SELECT id, name, symbol, symbol IS NOT NULL AND count(*) OVER (PARTITION BY symbol) > 1 AS shared_symbol,
        CASE WHEN id = min(id) OVER (PARTITION BY symbol) THEN 'CRYPTO:' || symbol END AS ticker
    FROM coins)
SELECT id AS coin_id, name, symbol, shared_symbol, count(url) AS mention_count, avg(score) AS avg_score,
    max(time) AS last_mentioned
FROM owners LEFT JOIN mentions USING (ticker) GROUP BY ALL"""

CATEGORY_LEADERBOARD = f"""
WITH monthly AS (
    SELECT *, {time_text("last_updated")} AS time, date_trunc('month', time)::DATE AS month FROM category_records
    WHERE id IS NOT NULL AND {finite_or_null("market_cap")} > 0 AND time IS NOT NULL {qualify_latest_per_key("id, month", first="time")}),
ranked AS (
    SELECT month, id, name, market_cap, volume, rank() OVER (PARTITION BY month ORDER BY market_cap DESC) AS cap_rank
    FROM monthly)
SELECT ranked.*, earlier.cap_rank AS previous_rank, ranked.market_cap / earlier.market_cap - 1 AS cap_growth
FROM ranked LEFT JOIN ranked AS earlier ON earlier.id = ranked.id AND earlier.month = ranked.month - INTERVAL 1 MONTH"""

MARKET_DAILY_OVERVIEW = f"""
WITH {ARTICLES}, {READINGS}, {SNAPSHOTS}, {_TOTALS},
coverage AS (SELECT day, count(*) AS published, avg(overall) AS news_sentiment
    FROM articles WHERE day IS NOT NULL GROUP BY day)
SELECT day, close AS index_close, mood AS fear_greed, inflow AS etf_net_inflow, coalesce(published, 0) AS article_count,
    news_sentiment
FROM closes FULL JOIN moods USING (day) FULL JOIN (SELECT trade_date AS day, inflow FROM inflows) USING (day)
    FULL JOIN coverage USING (day)"""

NEWS_MARKET_CONTEXT = f"""
WITH {ARTICLES}, {READINGS}, {SNAPSHOTS},
dated AS (
    SELECT url, time, time - INTERVAL 24 HOUR AS day_before, time + INTERVAL 24 HOUR AS day_after
    FROM articles WHERE time IS NOT NULL)
SELECT url, dated.time AS time_published, CASE WHEN readings.time >= day_before THEN readings.value END AS fear_greed,
    CASE WHEN levels.time >= day_before THEN levels.value END AS index_value,
    CASE WHEN later.time > dated.time THEN later.value END AS index_value_next
FROM dated ASOF LEFT JOIN readings ON dated.time >= readings.time ASOF LEFT JOIN levels ON dated.time >= levels.time
    ASOF LEFT JOIN levels AS later ON day_after >= later.time"""

SENTIMENT_RETURN_CORRELATION = f"""
WITH {ARTICLES}, {SNAPSHOTS},
sentiments AS (SELECT ticker, day, avg(score) AS sentiment FROM mentions WHERE score IS NOT NULL GROUP BY ALL),
lagged AS (SELECT *, unnest(range(-3, 4))::INT AS lag_days FROM sentiments)
SELECT ticker, lag_days, count(*) AS pair_count,
    CASE WHEN count(DISTINCT round(sentiment, 12)) > 1 AND count(DISTINCT daily_return) > 1
        THEN corr(sentiment, daily_return) END AS correlation
FROM lagged JOIN index_returns ON index_returns.day = lagged.day + lag_days
WHERE daily_return IS NOT NULL GROUP BY ticker, lag_days HAVING count(*) >= 5"""

# The exact figures that the sketches estimate.

EXACT_TICKER_REACH = f"""
WITH entries AS (
    SELECT e.ticker, date_trunc('month', {time_text("time_published")})::DATE AS month, url, source
    FROM (SELECT *, unnest(ticker_sentiment) AS e FROM news_articles) WHERE e.ticker IS NOT NULL AND month IS NOT NULL),
running AS (SELECT *, count(DISTINCT url) OVER (PARTITION BY ticker ORDER BY month) AS to_date FROM entries)
SELECT ticker, month, count(DISTINCT url) AS articles, count(DISTINCT source) AS sources,
    max(to_date) AS articles_to_date
FROM running GROUP BY ALL"""

EXACT_TICKER_COUNTS = """
SELECT e.ticker, count(*) AS entries FROM (SELECT unnest(ticker_sentiment) AS e FROM news_articles)
WHERE e.ticker IS NOT NULL GROUP BY ALL"""

SORTED_SCORES_AND_DELAYS = f"""
SELECT source, list_sort(list(overall_sentiment_score)) AS scores,
    list_sort(list((epoch_us(fetched_at) - epoch_us(time)) / 1e6)) AS delays
FROM (SELECT *, {time_text("time_published")} AS time FROM news_articles)
WHERE source IS NOT NULL AND isfinite(overall_sentiment_score) AND time IS NOT NULL GROUP BY source"""
