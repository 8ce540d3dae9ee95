"""Reference SQL for DuckDB, stating what several queries return.

Each constant runs over the corpus tables registered as views under their
table names.  The tests compare the Spark queries with them row for row.
"""

CURRENT_VERSIONS_CTE = """
d AS (SELECT DISTINCT path, modified, length, content FROM cif_files),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified DESC, content DESC) AS rn,
             count(*) OVER (PARTITION BY path) AS versions
      FROM d)
"""

LIST_FILES_SQL = "WITH " + CURRENT_VERSIONS_CTE + """
SELECT path, split_part(path, '/', 1) AS source, regexp_extract(path, '^(.*)/', 1) AS run,
       regexp_extract(path, '[^/]*$') AS name, modified, length AS size_bytes, length = 0 AS is_empty,
       versions::INTEGER AS versions
FROM r WHERE rn = 1
"""

EMPTY_FILES_SQL = "WITH " + CURRENT_VERSIONS_CTE + """
SELECT path, split_part(path, '/', 1) AS source, regexp_extract(path, '^(.*)/', 1) AS run, modified
FROM r WHERE rn = 1 AND length = 0
"""

CURRENT_ERRORS_CTE = """
e AS (SELECT DISTINCT trim(replace(path, '\\', '/')) AS norm_path, stage, trim(message) AS message, detail,
             logged_at
      FROM error_log),
a AS (SELECT norm_path, count(DISTINCT logged_at)::INTEGER AS attempts FROM e GROUP BY norm_path),
ranked AS (SELECT *, row_number() OVER (PARTITION BY norm_path
                                        ORDER BY logged_at DESC, stage DESC, message DESC,
                                                 detail DESC NULLS LAST) AS rn
           FROM e),
cur AS (SELECT ranked.norm_path, split_part(ranked.norm_path, '/', 1) AS source, stage, message, detail,
               logged_at, attempts
        FROM ranked JOIN a USING (norm_path) WHERE rn = 1)
"""

CURRENT_ERRORS_SQL = "WITH " + CURRENT_ERRORS_CTE + "SELECT * FROM cur"

ERROR_TOTAL_SQL = """
SELECT count(DISTINCT trim(replace(path, '\\', '/')))::BIGINT AS total_errors FROM error_log
"""

ERRORS_BY_SOURCE_SQL = "WITH " + CURRENT_ERRORS_CTE + """,
c AS (SELECT source, count(*)::BIGINT AS count FROM cur GROUP BY source),
t AS (SELECT sum(count)::BIGINT AS total FROM c)
SELECT source, count, ((20000 * count + total) // (2 * total)) / 100.0 AS share,
       (row_number() OVER (ORDER BY count DESC, source))::INTEGER AS rank
FROM c, t
"""

ERROR_TREND_DAILY_SQL = """
SELECT CAST(logged_at AS DATE) AS day, stage, count(*)::BIGINT AS n_rows,
       count(DISTINCT replace(path, '\\', '/'))::BIGINT AS n_paths
FROM (SELECT DISTINCT * FROM error_log) GROUP BY 1, 2
"""

REPEATED_FAILURES_SQL = """
WITH e AS (SELECT trim(replace(path, '\\', '/')) AS norm_path, logged_at FROM error_log),
g AS (SELECT norm_path, count(DISTINCT logged_at)::INTEGER AS attempts, min(logged_at) AS first_logged_at,
             max(logged_at) AS last_logged_at FROM e GROUP BY norm_path HAVING count(DISTINCT logged_at) >= 2)
SELECT g.*, norm_path IN (SELECT path FROM cif_files) AS still_listed FROM g
"""

MISSING_FILES_SQL = "WITH " + CURRENT_ERRORS_CTE + """
SELECT norm_path, source, regexp_extract(norm_path, '^(.*)/', 1) AS run, stage, logged_at
FROM cur WHERE norm_path NOT IN (SELECT path FROM cif_files)
"""

RUN_SOURCE_MISMATCH_SQL = """
SELECT DISTINCT run_id, run_path, source, split_part(run_path, '/', 1) AS path_source,
       lower(trim(source)) = lower(split_part(run_path, '/', 1)) AS same_ignoring_case
FROM generation_runs WHERE trim(source) <> split_part(run_path, '/', 1)
"""

ORPHAN_RUN_DIRECTORIES_SQL = "WITH " + CURRENT_VERSIONS_CTE + """,
seen AS (SELECT regexp_extract(path, '^(.*)/', 1) AS run_path, count(*)::BIGINT AS n_files
         FROM r WHERE rn = 1 GROUP BY 1),
reg AS (SELECT DISTINCT run_path FROM generation_runs)
SELECT coalesce(seen.run_path, reg.run_path) AS run_path, seen.run_path IS NOT NULL AS in_files,
       reg.run_path IS NOT NULL AS in_registry, coalesce(n_files, 0)::BIGINT AS n_files
FROM seen FULL OUTER JOIN reg ON seen.run_path = reg.run_path
WHERE seen.run_path IS NULL OR reg.run_path IS NULL
"""

LATE_FILES_SQL = "WITH " + CURRENT_VERSIONS_CTE + """,
fin AS (SELECT run_path, max(finished_at) AS finished_at FROM generation_runs GROUP BY run_path
        HAVING max(finished_at) IS NOT NULL)
SELECT path, fin.run_path, modified, finished_at,
       (epoch_us(modified) - epoch_us(finished_at)) / 3600000000.0 AS hours_late
FROM r JOIN fin ON regexp_extract(r.path, '^(.*)/', 1) = fin.run_path
WHERE rn = 1 AND (epoch_us(modified) - epoch_us(finished_at)) / 3600000000.0 > 24
"""

MOMENT_LABEL_CONSENSUS_SQL = """
SELECT path, avg(magmom_per_atom) AS label, count(*)::INTEGER AS n_values,
       max(magmom_per_atom) - min(magmom_per_atom) AS spread, list_sort(list(DISTINCT method)) AS methods
FROM (SELECT DISTINCT * FROM moment_labels) WHERE magmom_per_atom IS NOT NULL GROUP BY path
"""

EXACT_DUPLICATE_CONTENT_SQL = "WITH " + CURRENT_VERSIONS_CTE + """,
cur AS (SELECT path, content, regexp_extract(path, '^(.*)/', 1) AS run FROM r WHERE rn = 1 AND length > 0),
g AS (SELECT content, min(path) AS group_key, count(*)::INTEGER AS n_copies,
             count(DISTINCT run)::INTEGER AS n_runs FROM cur GROUP BY content HAVING count(*) >= 2)
SELECT path, group_key, n_copies, n_runs FROM cur JOIN g USING (content)
"""

CHECKPOINT_COPY_AUDIT_SQL = "WITH " + CURRENT_VERSIONS_CTE + """,
cur AS (SELECT path, content FROM r WHERE rn = 1),
p AS (SELECT path, content,
             regexp_extract(path, '^(.*)/', 1) || '/eval_gen_FM'
             || regexp_extract(path, 'eval_gen_partial_FM([0-9]+)_([0-9]+)_([0-9]+)\\.cif$', 1) || '_'
             || regexp_extract(path, 'eval_gen_partial_FM([0-9]+)_([0-9]+)_([0-9]+)\\.cif$', 3) || '.cif'
             AS final_path
      FROM cur WHERE regexp_matches(regexp_extract(path, '[^/]*$'),
                                    '^eval_gen_partial_FM[0-9]+_[0-9]+_[0-9]+\\.cif$'))
SELECT p.path, p.final_path, f.path IS NOT NULL AS final_exists, coalesce(p.content = f.content, false) AS identical
FROM p LEFT JOIN cur f ON f.path = p.final_path
"""

CLASSIFY_ERRORS_SQL = "WITH " + CURRENT_ERRORS_CTE + """,
v AS (SELECT cur.norm_path, f.length, hex(f.content) AS h,
             row_number() OVER (PARTITION BY cur.norm_path ORDER BY f.modified DESC, f.content DESC) AS rn
      FROM cur JOIN cif_files f ON f.path = cur.norm_path AND f.modified <= cur.logged_at)
SELECT cur.norm_path,
       CASE WHEN v.norm_path IS NULL THEN 'missing_file'
            WHEN v.length = 0 THEN 'empty_file'
            WHEN starts_with(v.h, '23205741524E494E473A') OR starts_with(v.h, 'EFBBBF23205741524E494E473A')
                 THEN 'crystallm_postprocess_failed'
            WHEN contains(lower(cur.message), 'no structures') THEN 'no_structures_parsed'
            ELSE 'other' END AS category
FROM cur LEFT JOIN (SELECT * FROM v WHERE rn = 1) v ON v.norm_path = cur.norm_path
"""

FILE_PROVENANCE_SQL = """
WITH p AS (SELECT DISTINCT path FROM (SELECT path FROM cif_files UNION ALL SELECT path FROM error_log)),
n AS (SELECT path, replace(path, '\\', '/') AS norm_path FROM p),
x AS (SELECT *, split_part(norm_path, '/', 1) AS source,
             CASE WHEN strpos(norm_path, '/') > 0 THEN regexp_extract(norm_path, '^(.*)/', 1) END AS run,
             regexp_replace(regexp_extract(norm_path, '[^/]*$'), '\\.cif$', '') AS name
      FROM n)
SELECT path, norm_path, source, run, name,
       try_strptime(nullif(regexp_extract(run, '([0-9]{8}_[0-9]{6})', 1), ''), '%Y%m%d_%H%M%S') AS run_ts,
       TRY_CAST(nullif(regexp_extract(name, '^eval_gen_(partial_)?FM([0-9]+)_', 2), '') AS INTEGER) AS fm_group,
       TRY_CAST(nullif(regexp_extract(name, '^eval_gen_partial_FM[0-9]+_([0-9]+)_[0-9]+$', 1), '') AS INTEGER)
           AS checkpoint,
       TRY_CAST(nullif(regexp_extract(name, '([0-9]+)[^0-9]*$', 1), '') AS BIGINT) AS index,
       CASE WHEN source = 'CrystalLLM' AND strpos(name, '__') > 0 AND strpos(name, '_') < strpos(name, '__')
            THEN split_part(name, '_', 1) END AS family
FROM x
"""

ENCODING_AUDIT_SQL = "WITH " + CURRENT_VERSIONS_CTE + """,
cur AS (SELECT path, content, hex(content) AS h FROM r WHERE rn = 1 AND length > 0)
SELECT split_part(path, '/', 1) AS source, count(*)::BIGINT AS n_files,
       count(*) FILTER (WHERE starts_with(h, 'EFBBBF'))::BIGINT AS n_bom,
       count(*) FILTER (WHERE regexp_matches(h, '^(..)*0D0A'))::BIGINT AS n_crlf,
       count(*) FILTER (WHERE TRY_CAST(content AS VARCHAR) IS NULL)::BIGINT AS n_invalid_utf8,
       count(*) FILTER (WHERE regexp_matches(h, '^(..)*[89A-F]'))::BIGINT AS n_non_ascii
FROM cur GROUP BY 1
"""

COMPARE_RUNS_SQL = """
WITH c AS (""" + CLASSIFY_ERRORS_SQL + """),
reg AS (SELECT run_path, min(started_at) AS started_at FROM generation_runs GROUP BY run_path),
cats AS (SELECT unnest(['missing_file', 'empty_file', 'crystallm_postprocess_failed', 'no_structures_parsed',
                        'other']) AS category),
cnt AS (SELECT regexp_extract(norm_path, '^(.*)/', 1) AS run_path, category, count(*) AS k FROM c GROUP BY 1, 2),
grid AS (SELECT reg.run_path, split_part(reg.run_path, '/', 1) AS source, reg.started_at, cats.category,
                coalesce(cnt.k, 0)::BIGINT AS n
         FROM reg CROSS JOIN cats
         LEFT JOIN cnt ON cnt.run_path = reg.run_path AND cnt.category = cats.category)
SELECT run_path, source, started_at, category, n,
       lag(n) OVER (PARTITION BY source, category ORDER BY started_at, run_path) AS prev_n,
       n - lag(n) OVER (PARTITION BY source, category ORDER BY started_at, run_path) AS change
FROM grid
"""

_HINT_CASE = """CASE category
         WHEN 'empty_file' THEN 'Generated CIF is empty (0 bytes).'
         WHEN 'no_structures_parsed' THEN 'Parser could not build any structure from CIF.'
         WHEN 'crystallm_postprocess_failed' THEN 'CrystaLLM reported post-processing failure.'
         WHEN 'missing_file' THEN 'Listed file is not in the corpus.'
         ELSE 'Failure after parsing; see detail.' END"""

ERRORS_BY_CATEGORY_SQL = """
WITH c AS (""" + CLASSIFY_ERRORS_SQL + """),
g AS (SELECT category, count(*)::BIGINT AS count FROM c GROUP BY category),
t AS (SELECT sum(count)::BIGINT AS total FROM g)
SELECT category, count, ((20000 * count + total) // (2 * total)) / 100.0 AS share, """ + _HINT_CASE + """ AS hint,
       (row_number() OVER (ORDER BY count DESC, category))::INTEGER AS rank
FROM g, t
"""

TOP_CATEGORIES_SQL = ("SELECT category, count, share, rank FROM (" + ERRORS_BY_CATEGORY_SQL
                      + ") WHERE rank <= 5")

EXAMPLE_FILES_SQL = """
WITH c AS (""" + CLASSIFY_ERRORS_SQL + """)
SELECT category, norm_path, rank FROM (
  SELECT category, norm_path, (row_number() OVER (PARTITION BY category ORDER BY norm_path))::INTEGER AS rank
  FROM c) WHERE rank <= 3
"""

DIAGNOSIS_COMPACT_REPORT_SQL = """
WITH c AS (""" + CLASSIFY_ERRORS_SQL + """),
g AS (SELECT split_part(norm_path, '/', 1) AS source, category, count(*)::BIGINT AS count FROM c GROUP BY 1, 2),
t AS (SELECT sum(count)::BIGINT AS total FROM g)
SELECT source, category, count, ((20000 * count + total) // (2 * total)) / 100.0 AS share FROM g, t
"""

TOP_MESSAGES_SQL = """
WITH c AS (SELECT x.category, cur.message FROM (""" + CLASSIFY_ERRORS_SQL + """) x
           JOIN (WITH """ + CURRENT_ERRORS_CTE + """SELECT norm_path, message FROM cur) cur USING (norm_path)),
g AS (SELECT category, trim(message) AS message, count(*)::BIGINT AS n FROM c GROUP BY 1, 2)
SELECT category, message, n, rank FROM (
  SELECT *, (row_number() OVER (PARTITION BY category ORDER BY n DESC, message))::INTEGER AS rank FROM g)
WHERE rank <= 3
"""

CATEGORY_HINTS_SQL = "SELECT norm_path, category, " + _HINT_CASE + " AS hint FROM (" + CLASSIFY_ERRORS_SQL + ")"
