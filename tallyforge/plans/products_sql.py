"""DuckDB SQL for the text and record matching queries. Every pair that shares a token is scored, without pruning."""

from tallyforge.plans.ingest_sql import GOLD_CTE, RECORDS_CTE

TOKENS_BASE_CTES = f"""
WITH {RECORDS_CTE},
worded AS (
    SELECT *, list_transform(regexp_extract_all(record_text, '[A-Za-z0-9_]+'), lambda w: lower(w)) AS words,
           (SELECT coalesce(list(word), []) FROM stop_words WHERE word IS NOT NULL) AS stop
    FROM listings),
every_listing AS (SELECT *, list_filter(words, lambda w: NOT list_contains(stop, w)) AS tokens FROM worded),
tokenized AS (FROM every_listing SEMI JOIN records USING (catalog_name, line_id)),
frequencies AS (
    SELECT catalog_name, record_id, token, count(*) / n AS tf
    FROM (SELECT catalog_name, record_id, len(tokens) AS n, unnest(tokens) AS token FROM tokenized)
    GROUP BY catalog_name, record_id, token, n),
idfs AS (SELECT token, count(*) AS df, (SELECT count(*) FROM records) / count(*) AS idf FROM frequencies GROUP BY 1),
weights AS (
    SELECT catalog_name, record_id, token, tf, tf * idf AS weight,
           sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY catalog_name, record_id)) AS record_norm
    FROM frequencies JOIN idfs USING (token)),
candidates AS (
    SELECT s.record_id AS shop_id, f.record_id AS feed_id, list(token ORDER BY token) AS shared_tokens,
           sum(s.weight * f.weight / s.record_norm / f.record_norm) AS similarity
    FROM weights s JOIN weights f USING (token)
    WHERE s.catalog_name = 'shop' AND f.catalog_name = 'feed' GROUP BY 1, 2)"""

_GOLD_BASE_CTES = f"""{TOKENS_BASE_CTES}, {GOLD_CTE},
pairs AS (
    SELECT shop_id, feed_id, coalesce(similarity, 0) AS similarity, gold.shop_id IS NOT NULL AS is_gold,
           candidates.shop_id IS NOT NULL AS is_candidate, floor(round(100 * coalesce(similarity, 0), 7))::INT AS bin,
           shop_id IN (SELECT record_id FROM records WHERE catalog_name = 'shop')
               AND feed_id IN (SELECT record_id FROM records WHERE catalog_name = 'feed') AS both_known
    FROM candidates FULL JOIN gold USING (shop_id, feed_id)),
binned AS (SELECT bin, is_gold, count(*) AS n FROM pairs GROUP BY 1, 2),
thresholds AS (
    SELECT t::INT AS threshold_pct,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM binned WHERE is_gold AND bin >= t) AS true_pos,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM binned WHERE NOT is_gold AND bin >= t) AS false_pos,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM binned WHERE is_gold AND bin < t) AS false_neg
    FROM range(100) AS steps(t)),
measures AS (
    SELECT *, true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
           true_pos / nullif(true_pos + false_neg, 0) AS match_recall,
           2 * match_precision * match_recall / nullif(match_precision + match_recall, 0) AS f_measure
    FROM thresholds)"""

CATALOG_WORDS = (
    f"{TOKENS_BASE_CTES} SELECT catalog_name, record_id, words AS tokens FROM tokenized"
)
CATALOG_TOKENS = f"{TOKENS_BASE_CTES} SELECT catalog_name, record_id, tokens, len(tokens)::INT AS token_count FROM tokenized"
TERM_FREQUENCIES = f"{TOKENS_BASE_CTES} SELECT * FROM frequencies"
TOKEN_IDF = f"{TOKENS_BASE_CTES} SELECT * FROM idfs"
TFIDF_WEIGHTS = f"{TOKENS_BASE_CTES} SELECT * FROM weights"
INVERTED_INDEX = (
    f"{TOKENS_BASE_CTES} SELECT token, catalog_name, record_id FROM frequencies"
)
ALL_SIMILARITIES = (
    f"{TOKENS_BASE_CTES} SELECT shop_id, feed_id, similarity FROM candidates"
)
STRONG_SIMILARITIES = f"{ALL_SIMILARITIES} WHERE round(similarity, 9) >= 0.5"
GOLD_PAIR_SCORES = f"{_GOLD_BASE_CTES} SELECT shop_id, feed_id, both_known, similarity FROM pairs WHERE is_gold"
THRESHOLD_METRICS = f"{_GOLD_BASE_CTES} SELECT * FROM measures"

VECTOR_NORMS = f"""{TOKENS_BASE_CTES}
SELECT catalog_name, record_id, max(record_norm) AS record_norm FROM weights GROUP BY 1, 2"""

TOKEN_TOTALS = f"""{TOKENS_BASE_CTES}
SELECT catalog_name, count(*) AS records, sum(len(tokens))::BIGINT AS tokens,
       first(record_id ORDER BY len(tokens) DESC, record_id) AS longest_id, max(len(tokens))::INT AS longest_tokens
FROM tokenized GROUP BY 1"""

LONGEST_RECORDS = f"""{TOKENS_BASE_CTES}
SELECT row_number() OVER (ORDER BY len(tokens) DESC, catalog_name, record_id)::INT AS place, catalog_name, record_id,
       len(tokens)::INT AS token_count
FROM tokenized QUALIFY place <= 10"""

MOST_COMMON_TOKENS = f"""{TOKENS_BASE_CTES}
SELECT row_number() OVER (ORDER BY df DESC, token)::INT AS place, * FROM idfs QUALIFY place <= 11"""

IDF_HISTOGRAM = f"""{TOKENS_BASE_CTES},
placed AS (
    SELECT min(idf) OVER () AS lo, max(idf) OVER () AS hi,
           IF(hi = lo, 0, least(floor(round(50 * (idf - lo) / (hi - lo), 7)), 49))::INT AS bin
    FROM idfs),
bins AS (SELECT unnest(range(50))::INT AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM placed))
SELECT bin, bins.lo + bin * (bins.hi - bins.lo) / 50 AS bin_start, count(placed.bin) AS tokens
FROM bins LEFT JOIN placed USING (bin) GROUP BY 1, 2"""

CANDIDATE_PAIRS = f"""{TOKENS_BASE_CTES}
SELECT shop_id, feed_id, shared_tokens, len(shared_tokens)::INT AS shared_count FROM candidates"""

RELISTING_SIMILARITY = f"""{TOKENS_BASE_CTES},
relisted AS (
    SELECT catalog_name, record_id, count(*) AS listings, arg_min(tokens, line_id) AS a, arg_max(tokens, line_id) AS b
    FROM every_listing GROUP BY 1, 2 HAVING count(*) > 1),
texts AS (SELECT tokens FROM tokenized UNION ALL SELECT a FROM relisted),
text_idfs AS (
    SELECT token, (SELECT count(*) FROM texts) / count(*) AS idf
    FROM (SELECT unnest(list_distinct(tokens)) AS token FROM texts) GROUP BY 1),
aligned AS (
    SELECT catalog_name, record_id, idf * len(list_filter(a, lambda t: t = token)) AS wa,
           idf * len(list_filter(b, lambda t: t = token)) AS wb
    FROM (SELECT *, unnest(list_distinct(a || b)) AS token FROM relisted) JOIN text_idfs USING (token))
SELECT catalog_name, record_id, listings,
       coalesce(sum(wa * wb) / nullif(sqrt(sum(wa * wa) * sum(wb * wb)), 0), 0) AS similarity
FROM relisted LEFT JOIN aligned USING (catalog_name, record_id) GROUP BY 1, 2, 3"""

MATCH_SCORE_STATS = f"""{_GOLD_BASE_CTES},
totals AS (
    SELECT count(*) FILTER (is_gold AND both_known) AS gold_pairs,
           coalesce(sum(similarity) FILTER (is_gold), 0) AS gold_sum,
           coalesce(sum(similarity) FILTER (NOT is_gold), 0) AS other_sum,
           (SELECT count(*) FILTER (catalog_name = 'shop') * count(*) FILTER (catalog_name = 'feed') FROM records) AS n
    FROM pairs)
SELECT 'gold' AS kind, gold_pairs AS pairs, gold_sum / nullif(gold_pairs, 0) AS mean_similarity FROM totals
UNION ALL SELECT 'other', n - gold_pairs, other_sum / nullif(n - gold_pairs, 0) FROM totals"""

SCORE_HISTOGRAM = f"""{_GOLD_BASE_CTES}
SELECT b::INT AS bin, count(*) FILTER (is_candidate) AS candidates, count(*) FILTER (NOT is_gold) AS not_gold,
       count(*) FILTER (is_gold) AS gold
FROM range(101) AS bins(b) LEFT JOIN pairs ON bin = b GROUP BY b"""

BEST_THRESHOLD_LINKS = f"""{_GOLD_BASE_CTES},
tuned AS (
    SELECT *, (SELECT threshold_pct FROM measures ORDER BY round(coalesce(f_measure, 0), 9) DESC, 1 LIMIT 1) AS cut
    FROM pairs)
SELECT shop_id, feed_id, similarity, cut AS threshold_pct,
       CASE WHEN NOT is_gold THEN 'false_pos' WHEN bin >= cut THEN 'true_pos' ELSE 'false_neg' END AS outcome
FROM tuned WHERE is_gold OR bin >= cut"""

BEST_MATCHES = f"""{TOKENS_BASE_CTES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY round(similarity, 9) DESC, shop_id) AS for_feed,
              row_number() OVER (PARTITION BY shop_id ORDER BY round(similarity, 9) DESC, feed_id) AS for_shop
    FROM candidates QUALIFY for_feed = 1)
SELECT record_id AS feed_id, shop_id, coalesce(similarity, 0) AS similarity, coalesce(for_shop = 1, false) AS mutual
FROM records LEFT JOIN ranked ON record_id = feed_id WHERE catalog_name = 'feed'"""

PAIR_REVIEWS = f"""{TOKENS_BASE_CTES}, {GOLD_CTE},
units AS (SELECT catalog_name, record_id, token, weight / record_norm AS unit FROM weights),
of_shop AS (SELECT gold.*, token, unit AS a FROM gold JOIN units ON catalog_name = 'shop' AND record_id = shop_id),
of_feed AS (SELECT gold.*, token, unit AS b FROM gold JOIN units ON catalog_name = 'feed' AND record_id = feed_id),
aligned AS (FROM of_shop FULL JOIN of_feed USING (shop_id, feed_id, token))
SELECT shop_id, feed_id,
       shop_id IN (SELECT record_id FROM records WHERE catalog_name = 'shop') AS shop_known,
       feed_id IN (SELECT record_id FROM records WHERE catalog_name = 'feed') AS feed_known,
       coalesce(sum(a * b), 0) AS similarity,
       coalesce(list(token ORDER BY token) FILTER (a * b IS NOT NULL), []) AS shared_tokens,
       coalesce(list(a * b ORDER BY token) FILTER (a * b IS NOT NULL), []) AS contributions,
       coalesce(list(token ORDER BY token) FILTER (a IS NOT NULL AND b IS NULL), []) AS shop_only,
       coalesce(list(token ORDER BY token) FILTER (b IS NOT NULL AND a IS NULL), []) AS feed_only
FROM gold LEFT JOIN aligned USING (shop_id, feed_id) GROUP BY 1, 2"""
