"""DuckDB statements that state what the jobs return, used as test oracles.

Each statement reads the input tables registered as views under their names
(``gram_lines``, ``series_matrix``, ...). They are written in long form with
GROUP BY and joins, a different formulation from the Spark jobs (which work
on arrays per row), so that agreement is a real cross-check. Counts use
HUGEINT so that moments of integer series are exact.
"""

# Winning line per n-gram, parsed into one row per n-gram and stored year.
PARSED_LINES_CTE = r"""
body AS (
    SELECT line_id, landed_at, regexp_replace(line, '\r$', '') AS body FROM gram_lines
),
tok AS (
    SELECT line_id, landed_at, body,
           list_filter(regexp_split_to_array(split_part(body, chr(9), 1), ' +'), lambda t: t <> '') AS tokens
    FROM body
),
chosen AS (
    SELECT line_id, landed_at, body, tokens, array_to_string(tokens, ' ') AS ngram
    FROM tok WHERE len(tokens) > 0
    QUALIFY row_number() OVER (PARTITION BY array_to_string(tokens, ' ')
                               ORDER BY landed_at DESC, line_id DESC) = 1
),
fields AS (
    SELECT ngram, tokens,
           unnest(string_split(body, chr(9))) AS fld,
           unnest(range(len(string_split(body, chr(9))))) AS pos
    FROM chosen
),
typed AS (
    SELECT ngram, tokens, pos,
           CASE WHEN regexp_full_match(string_split(fld, ',')[1], '[+-]?[0-9]+')
                THEN TRY_CAST(string_split(fld, ',')[1] AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(string_split(fld, ',')[2], '[+-]?[0-9]+')
                THEN TRY_CAST(string_split(fld, ',')[2] AS BIGINT) END AS frequency,
           CASE WHEN regexp_full_match(string_split(fld, ',')[3], '[+-]?[0-9]+')
                THEN TRY_CAST(string_split(fld, ',')[3] AS BIGINT) END AS book_frequency
    FROM fields WHERE pos > 0 AND fld <> ''
),
parsed_lines AS (
    SELECT ngram, tokens, year, frequency, book_frequency FROM typed WHERE year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ngram, year ORDER BY pos DESC) = 1
),
ngrams AS (
    SELECT ngram, sum(coalesce(frequency, 0))::BIGINT AS total, count(*)::INTEGER AS stored_years
    FROM parsed_lines GROUP BY ngram
)
"""

PARSED_LINES_SQL = (
    "WITH" + PARSED_LINES_CTE + "SELECT ngram, tokens, year, frequency, book_frequency FROM parsed_lines"
)

WINDOW_TOTAL_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT ngram,
       sum(coalesce(frequency, 0))::BIGINT AS total_all,
       sum(CASE WHEN year BETWEEN 1800 AND 2000 THEN coalesce(frequency, 0) ELSE 0 END)::BIGINT AS total_window,
       count(*)::INTEGER AS stored_years
FROM parsed_lines GROUP BY ngram
"""
)

# Children of every n-gram of two or more tokens, present or not.
CHILDREN_CTE = r"""
kids AS (
    SELECT ngram,
           array_to_string(t[1:len(t) - 1], ' ') AS left_child,
           array_to_string(t[2:], ' ') AS right_child,
           len(t)::INTEGER AS n_tokens
    FROM (SELECT ngram, string_split(ngram, ' ') AS t FROM ngrams) WHERE len(t) >= 2
),
child_table AS (
    SELECT k.* FROM kids k
    JOIN ngrams l ON l.ngram = k.left_child
    JOIN ngrams r ON r.ngram = k.right_child
)
"""

CHILD_TABLE_SQL = (
    "WITH" + PARSED_LINES_CTE + "," + CHILDREN_CTE + "SELECT ngram, left_child, right_child, n_tokens FROM child_table"
)

ORPHAN_NGRAMS_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + ","
    + CHILDREN_CTE
    + """
SELECT k.ngram, k.left_child, k.right_child,
       l.ngram IS NULL AS left_missing, r.ngram IS NULL AS right_missing
FROM kids k
LEFT JOIN ngrams l ON l.ngram = k.left_child
LEFT JOIN ngrams r ON r.ngram = k.right_child
WHERE l.ngram IS NULL OR r.ngram IS NULL
"""
)

TRIGRAM_CHILDREN_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + ","
    + CHILDREN_CTE
    + """
SELECT c.ngram, c.left_child, c.right_child, n.total AS total_n, l.total AS total_l, r.total AS total_r
FROM child_table c
JOIN ngrams n ON n.ngram = c.ngram
JOIN ngrams l ON l.ngram = c.left_child
JOIN ngrams r ON r.ngram = c.right_child
WHERE c.n_tokens = 3
"""
)

# Dense (zero-filled) series of modelled n-grams over 1800..2000.
DENSE_CTE = r"""
years AS (SELECT range::INTEGER AS year FROM range(1800, 2001)),
win AS (
    SELECT ngram, year, coalesce(frequency, 0) AS f FROM parsed_lines WHERE year BETWEEN 1800 AND 2000
),
dense AS (
    SELECT c.ngram, y.year,
           coalesce(n.f, 0)::BIGINT AS frequency_n,
           coalesce(l.f, 0)::BIGINT AS frequency_l,
           coalesce(r.f, 0)::BIGINT AS frequency_r
    FROM child_table c CROSS JOIN years y
    LEFT JOIN win n ON n.ngram = c.ngram AND n.year = y.year
    LEFT JOIN win l ON l.ngram = c.left_child AND l.year = y.year
    LEFT JOIN win r ON r.ngram = c.right_child AND r.year = y.year
)
"""

DENSE_SERIES_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + ","
    + CHILDREN_CTE
    + ","
    + DENSE_CTE
    + "SELECT ngram, year, frequency_n, frequency_l, frequency_r FROM dense"
)

# Least squares per n-gram from exact moments; rank decided on exact
# products of differences; z-scores and error in long form.
FIT_CTE = r"""
mom AS (
    SELECT ngram, count(*)::HUGEINT AS n,
           sum(frequency_n)::HUGEINT AS sy, sum(frequency_l)::HUGEINT AS sl, sum(frequency_r)::HUGEINT AS sr,
           sum(frequency_n::HUGEINT * frequency_n) AS syy, sum(frequency_l::HUGEINT * frequency_l) AS sll,
           sum(frequency_r::HUGEINT * frequency_r) AS srr, sum(frequency_l::HUGEINT * frequency_r) AS slr,
           sum(frequency_l::HUGEINT * frequency_n) AS sly, sum(frequency_r::HUGEINT * frequency_n) AS sry
    FROM dense GROUP BY ngram
),
cen AS (
    SELECT ngram, n, sy, sl, sr,
           (n * syy - sy * sy)::DOUBLE AS cyy, (n * sll - sl * sl)::DOUBLE AS cll,
           (n * srr - sr * sr)::DOUBLE AS crr, (n * slr - sl * sr)::DOUBLE AS clr,
           (n * sly - sl * sy)::DOUBLE AS cly, (n * sry - sr * sy)::DOUBLE AS cry,
           (n * syy - sy * sy) = 0 AS n_const,
           (n * sly - sl * sy) = 0 AND (n * sry - sr * sy) = 0 AS a_const
    FROM mom
),
firsts AS (
    SELECT ngram, arg_min(frequency_l, year) AS l0, arg_min(frequency_r, year) AS r0 FROM dense GROUP BY ngram
),
qpoint AS (
    SELECT d.ngram, arg_min(d.frequency_l, d.year) AS lq, arg_min(d.frequency_r, d.year) AS rq
    FROM dense d JOIN firsts f USING (ngram) WHERE d.frequency_l <> f.l0 GROUP BY d.ngram
),
ranks AS (
    SELECT f.ngram,
           coalesce(bool_or(q.ngram IS NOT NULL AND
               (d.frequency_l - f.l0)::HUGEINT * (q.rq - f.r0)::HUGEINT
               <> (d.frequency_r - f.r0)::HUGEINT * (q.lq - f.l0)::HUGEINT), false) AS full_rank
    FROM firsts f LEFT JOIN qpoint q USING (ngram) JOIN dense d ON d.ngram = f.ngram
    GROUP BY f.ngram
),
coef AS (
    SELECT c.*, r.full_rank,
           CASE WHEN r.full_rank THEN (crr * cly - clr * cry) / (cll * crr - clr * clr)
                WHEN cll + crr > 0 THEN (cll * cly + clr * cry) / ((cll + crr) * (cll + crr))
                ELSE 0 END AS coef_l,
           CASE WHEN r.full_rank THEN (cll * cry - clr * cly) / (cll * crr - clr * clr)
                WHEN cll + crr > 0 THEN (clr * cly + crr * cry) / ((cll + crr) * (cll + crr))
                ELSE 0 END AS coef_r
    FROM cen c JOIN ranks r USING (ngram)
),
icpt AS (
    SELECT *, sy::DOUBLE / n::DOUBLE - coef_l * (sl::DOUBLE / n::DOUBLE) - coef_r * (sr::DOUBLE / n::DOUBLE) AS ic
    FROM coef
),
fitted AS (
    SELECT d.ngram, d.year, d.frequency_n, d.frequency_l, d.frequency_r,
           i.ic + i.coef_l * d.frequency_l + i.coef_r * d.frequency_r AS approx,
           NOT (i.n_const OR i.a_const) AS scored
    FROM dense d JOIN icpt i USING (ngram)
),
zs AS (
    SELECT ngram, year, frequency_n, approx,
           CASE WHEN scored THEN (frequency_n - avg(frequency_n) OVER w) / stddev_pop(frequency_n) OVER w END AS zn,
           CASE WHEN scored THEN (approx - avg(approx) OVER w) / stddev_pop(approx) OVER w END AS za
    FROM fitted WINDOW w AS (PARTITION BY ngram)
),
scores AS (
    SELECT ngram, sqrt(avg((zn - za) * (zn - za))) AS rmse,
           list(zn ORDER BY year) AS zl, list(za ORDER BY year) AS al
    FROM zs GROUP BY ngram
),
final AS (
    SELECT i.ngram, t.total, i.coef_l, i.coef_r, i.ic, i.full_rank, s.rmse,
           CASE WHEN s.rmse IS NOT NULL THEN s.zl END AS zscore_n,
           CASE WHEN s.rmse IS NOT NULL THEN s.al END AS zscore_a,
           CASE WHEN i.n_const OR (i.coef_l * i.cly + i.coef_r * i.cry) / i.cyy = 0 THEN NULL
                ELSE (i.coef_l * i.cly + i.coef_r * i.cry) / i.cyy END AS r_squared
    FROM icpt i JOIN scores s USING (ngram) JOIN ngrams t USING (ngram)
)
"""

_FIT_WITH = "WITH" + PARSED_LINES_CTE + "," + CHILDREN_CTE + "," + DENSE_CTE + "," + FIT_CTE

NGRAM_FIT_SQL = _FIT_WITH + "SELECT ngram, total, coef_l, coef_r, ic, rmse, zscore_n, zscore_a FROM final"

OLS_COEFFICIENTS_SQL = _FIT_WITH + "SELECT ngram, coef_l, coef_r, ic, full_rank FROM final"

RMSE_EXPLICIT_SQL = _FIT_WITH + "SELECT ngram, rmse FROM final"

RMSE_CLOSED_FORM_SQL = (
    _FIT_WITH
    + "SELECT ngram, r_squared, CASE WHEN r_squared IS NOT NULL THEN sqrt(greatest(0, 2 * (1 - sqrt(r_squared)))) END AS rmse FROM final"
)

APPROX_SERIES_SQL = _FIT_WITH + "SELECT ngram, year, frequency_n, approx FROM fitted"

COMPRESS_WITH_ERROR_SQL = (
    _FIT_WITH
    + r""",
nonzero AS (
    SELECT ngram, sum(frequency_n)::BIGINT AS total_window,
           bool_or(frequency_n <> 0) AND bool_or(frequency_l <> 0) AND bool_or(frequency_r <> 0) AS usable
    FROM dense GROUP BY ngram
)
SELECT f.ngram, f.rmse, z.total_window, f.rmse <= 0.05 AS kept,
       CASE WHEN f.rmse <= 0.05 THEN f.zscore_n END AS zscore_n,
       CASE WHEN f.rmse <= 0.05 THEN f.zscore_a END AS zscore_a
FROM final f JOIN nonzero z USING (ngram)
WHERE z.usable AND f.rmse IS NOT NULL
"""
)

# Thresholds 0.0 .. 1.4; NULL error is never within a threshold.
COVERAGE_CURVE_SQL = (
    _FIT_WITH
    + r""",
th AS (SELECT round(range * 0.1, 1) AS threshold FROM range(0, 15))
SELECT th.threshold,
       count(f.rmse) FILTER (WHERE f.rmse <= th.threshold) AS n_within,
       count(*) AS n_all,
       100.0 * count(f.rmse) FILTER (WHERE f.rmse <= th.threshold) / count(*) AS percent
FROM th CROSS JOIN final f GROUP BY th.threshold
"""
)

RATIO_CURVE_COMPLETE_SQL = (
    _FIT_WITH
    + r""",
th AS (SELECT round(range * 0.1, 1) AS threshold FROM range(0, 15)),
cost AS (
    SELECT n.ngram, 8 + 12 * n.stored_years AS raw_cost, f.rmse
    FROM ngrams n LEFT JOIN final f USING (ngram)
)
SELECT th.threshold,
       count(*) FILTER (WHERE c.rmse <= th.threshold) AS n_compressed,
       count(*) FILTER (WHERE NOT coalesce(c.rmse <= th.threshold, false)) AS n_raw,
       sum(c.raw_cost)::BIGINT AS bytes_original,
       (36 * count(*) FILTER (WHERE c.rmse <= th.threshold)
        + coalesce(sum(c.raw_cost) FILTER (WHERE NOT coalesce(c.rmse <= th.threshold, false)), 0))::BIGINT AS bytes_stored,
       sum(c.raw_cost)::DOUBLE / (36 * count(*) FILTER (WHERE c.rmse <= th.threshold)
        + coalesce(sum(c.raw_cost) FILTER (WHERE NOT coalesce(c.rmse <= th.threshold, false)), 0)) AS ratio
FROM th CROSS JOIN cost c GROUP BY th.threshold
"""
)

SUMMARY_STATS_SQL = (
    _FIT_WITH
    + """
SELECT count(*) AS n_rows, count(rmse) AS n_scored, min(rmse) AS min_rmse, max(rmse) AS max_rmse,
       avg(rmse) AS avg_rmse, min(total) AS min_total, max(total) AS max_total
FROM final
"""
)

RMSE_HISTOGRAM_SQL = (
    _FIT_WITH
    + """,
bins AS (SELECT range::INTEGER AS bin FROM range(0, 29))
SELECT b.bin, 0.05 * b.bin AS lower,
       count(f.rmse) FILTER (WHERE least(floor(f.rmse / 0.05), 28) = b.bin) AS count
FROM bins b CROSS JOIN final f GROUP BY b.bin
"""
)

SUM_RMSE_BINS_SQL = (
    _FIT_WITH
    + """
SELECT floor(log10(total))::INTEGER AS decade, count(*) AS n, avg(rmse) AS avg_rmse,
       min(rmse) AS min_rmse, max(rmse) AS max_rmse
FROM final WHERE rmse IS NOT NULL AND total > 0 GROUP BY 1
"""
)

BOX_STATS_SQL = (
    _FIT_WITH
    + """,
scored AS (SELECT c.n_tokens, f.rmse FROM final f JOIN child_table c USING (ngram) WHERE f.rmse IS NOT NULL),
q AS (
    SELECT n_tokens, count(*) AS n,
           quantile_cont(rmse, 0.25) AS q1, quantile_cont(rmse, 0.5) AS median, quantile_cont(rmse, 0.75) AS q3
    FROM scored GROUP BY n_tokens
)
SELECT q.n_tokens, q.n, q.q1, q.median, q.q3,
       min(s.rmse) FILTER (WHERE s.rmse >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(s.rmse) FILTER (WHERE s.rmse <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE s.rmse < q.q1 - 1.5 * (q.q3 - q.q1) OR s.rmse > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN scored s USING (n_tokens)
GROUP BY q.n_tokens, q.n, q.q1, q.median, q.q3
"""
)

NGRAM_MAP_TABLE_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT ngram, map(list(year ORDER BY year), list(frequency ORDER BY year)) AS frequency,
       map(list(year ORDER BY year), list(book_frequency ORDER BY year)) AS book_frequency,
       count(*)::INTEGER AS stored_years
FROM parsed_lines GROUP BY ngram
"""
)

PARSE_LINES_WINDOW_WIDE_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + r""",
years AS (SELECT range::INTEGER AS year FROM range(1800, 2001)),
cells AS (
    SELECT n.ngram, y.year, coalesce(p.frequency, 0)::BIGINT AS v
    FROM ngrams n CROSS JOIN years y
    LEFT JOIN parsed_lines p ON p.ngram = n.ngram AND p.year = y.year
)
SELECT ngram, list(v ORDER BY year) AS counts FROM cells GROUP BY ngram
"""
)

TOP_NGRAMS_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT ngram, total, rank FROM (
    SELECT ngram, total, row_number() OVER (ORDER BY total DESC, ngram) AS rank FROM ngrams
) WHERE rank <= 100
"""
)

RARE_NGRAMS_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT ngram, total, rank FROM (
    SELECT ngram, total, row_number() OVER (ORDER BY total ASC, ngram) AS rank FROM ngrams
) WHERE rank <= 100
"""
)

NGRAMS_BY_TOTAL_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + "SELECT ngram, total, row_number() OVER (ORDER BY total DESC, ngram) AS rank FROM ngrams"
)

SAMPLE_BY_HASH_SQL = None  # Spark's hash has no DuckDB equivalent.

TOKEN_COUNTS_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + r""",
all_ngrams AS (SELECT DISTINCT ngram, tokens FROM chosen)
SELECT token, count(DISTINCT ngram) AS ngram_count
FROM (SELECT ngram, unnest(tokens) AS token FROM all_ngrams) GROUP BY token
"""
)

CONTAINS_TABLE_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT ngram, unnest(range(len(tokens)))::INTEGER AS position, unnest(tokens) AS token FROM chosen
"""
)

# 1- to 3-grams of the documents, counted per year (year = 1800 + doc_id mod 201);
# n-grams with a total of at least 20 over all years.
DOCUMENTS_NGRAM_CORPUS_SQL = r"""
WITH docs AS (
    SELECT doc_id, CAST(1800 + ((doc_id % 201) + 201) % 201 AS INTEGER) AS year,
           list_filter(regexp_split_to_array(lower(text), '[ \t\n\r]+'), lambda t: t <> '') AS tok
    FROM documents WHERE text IS NOT NULL
),
orders AS (
    SELECT doc_id, year, tok, unnest(range(1, 4)) AS n FROM docs
),
starts AS (
    SELECT doc_id, year, tok, n, unnest(range(0, greatest(len(tok) - n + 1, 0))) AS i FROM orders
),
occ AS (
    SELECT doc_id, year, array_to_string(tok[i + 1 : i + n], ' ') AS ngram FROM starts
),
per_year AS (
    SELECT ngram, year, count(*)::BIGINT AS frequency, count(DISTINCT doc_id)::BIGINT AS book_frequency
    FROM occ GROUP BY ngram, year
)
SELECT ngram, string_split(ngram, ' ') AS tokens, year, frequency, book_frequency
FROM per_year
QUALIFY sum(frequency) OVER (PARTITION BY ngram) >= 20
"""

# Logged search requests answered against the corpus: one request per
# request_id; kind trimmed and lower-cased; text trimmed with inner white space
# collapsed; word (one token) by token and position, phrase by leading
# tokens, lookup by the whole n-gram with its zero-filled window counts.
SEARCH_REQUEST_ANSWERS_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + r""",
years AS (SELECT range::INTEGER AS year FROM range(1800, 2001)),
cells AS (
    SELECT n.ngram, y.year, coalesce(p.frequency, 0)::BIGINT AS v
    FROM ngrams n CROSS JOIN years y
    LEFT JOIN parsed_lines p ON p.ngram = n.ngram AND p.year = y.year
),
wide AS (SELECT ngram, list(v ORDER BY year) AS counts FROM cells GROUP BY ngram),
req AS (
    SELECT DISTINCT ON (request_id) request_id, kind, query_text FROM search_requests
),
norm AS (
    SELECT request_id,
           lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind,
           regexp_replace(regexp_replace(query_text, '\s+', ' ', 'g'), '^ | $', '', 'g') AS q
    FROM req
),
valid AS (
    SELECT request_id, kind, q, string_split(q, ' ') AS qt FROM norm
    WHERE kind IN ('word', 'phrase', 'lookup') AND q IS NOT NULL AND q <> ''
      AND (kind <> 'word' OR len(string_split(q, ' ')) = 1)
),
positions AS (
    SELECT ngram, unnest(tokens) AS tok, unnest(range(len(tokens)))::INTEGER AS position FROM chosen
)
SELECT v.request_id, v.kind, p.ngram, p.position, NULL::BIGINT[] AS counts
FROM valid v JOIN positions p ON v.kind = 'word' AND p.tok = v.q
UNION ALL
SELECT v.request_id, v.kind, c.ngram, 0 AS position, NULL::BIGINT[] AS counts
FROM valid v JOIN chosen c
  ON v.kind = 'phrase' AND len(c.tokens) >= len(v.qt) AND c.tokens[1:len(v.qt)] = v.qt
UNION ALL
SELECT v.request_id, v.kind, c.ngram, NULL::INTEGER AS position, w.counts
FROM valid v JOIN chosen c ON v.kind = 'lookup' AND c.ngram = v.q
LEFT JOIN wide w ON w.ngram = c.ngram
"""
)
