"""DuckDB statements stating what the archive queries return at
``as_of = 2024-02-10 12:00:00`` (look-back window from 2024-01-11)."""

_ELIGIBLE = """
    archival_status = 'READY' AND output_file_name IS NOT NULL AND output_file_name <> ''
    AND start_date >= TIMESTAMP '2024-01-11 00:00:00'
"""

ARCHIVE_SELECT_CONTRACT = f"""
WITH j AS (SELECT * FROM doc_job WHERE {_ELIGIBLE} AND description LIKE 'SIL%'),
r AS (SELECT *, row_number() OVER (PARTITION BY input_file_name ORDER BY start_date DESC, id DESC) AS rn FROM j)
SELECT input_file_name, cga, output_file_name FROM r WHERE rn = 1
"""


def _with_meta(prefix: str, columns: str) -> str:
    return f"""
WITH j AS (SELECT * FROM doc_job WHERE {_ELIGIBLE} AND description LIKE '{prefix}%'),
m AS (SELECT DISTINCT * FROM doc_meta),
jm AS (SELECT j.id, j.input_file_name, j.output_file_name, j.start_date, m.* EXCLUDE (job_id)
       FROM j JOIN m ON m.job_id = j.id),
r AS (SELECT *, row_number() OVER (PARTITION BY input_file_name ORDER BY start_date DESC, id DESC, ds_id DESC) AS rn
      FROM jm)
SELECT {columns} FROM r WHERE rn = 1
"""


ARCHIVE_SELECT_DIGITAL = _with_meta(
    "Apollo",
    "input_file_name, output_file_name, ds_mode, ds_date_time, ds_id_cgs, contract_type, "
    "tv_order_number, bb_order_number, hw_order_number, offer_type",
)
ARCHIVE_SELECT_WORK_ORDER = _with_meta(
    "Report", "input_file_name, contract_code_tv, work_order_number, 'SOAS' AS odl_type, output_file_name"
)

ARCHIVE_SELECT_CONFIG = """
SELECT v.config_value AS cga_version, t.config_value AS file_name,
       coalesce(split_part(t.config_name, '_', 2), '') || '/' || coalesce(t.config_value, '') AS output_file_name
FROM doc_config t LEFT JOIN doc_config v ON v.config_name = t.config_name || '_version'
WHERE t.active AND contains(t.config_name, 'CGA') AND NOT contains(t.config_name, 'version')
  AND t.created_date >= TIMESTAMP '2024-02-10 00:00:00' AND t.created_date < TIMESTAMP '2024-02-11 00:00:00'
"""

ARCHIVE_MANIFEST = f"""
WITH s AS ({ARCHIVE_SELECT_CONFIG})
SELECT 'CGA' AS template,
       CAST(row_number() OVER (ORDER BY file_name ASC NULLS FIRST, cga_version ASC NULLS FIRST) AS INTEGER) AS line_no,
       coalesce(cga_version, '') || '|' || coalesce(file_name, '') AS line
FROM s
"""

ARCHIVE_BATCHES = f"""
WITH s AS ({ARCHIVE_SELECT_CONFIG}),
k AS (SELECT DISTINCT 'docs/output/' || output_file_name AS source_key FROM s),
r AS (SELECT source_key, row_number() OVER (ORDER BY source_key) - 1 AS i, count(*) OVER () AS n FROM k),
p AS (SELECT *, n // 4 AS q, n % 4 AS rem FROM r)
SELECT source_key,
       CAST(CASE WHEN i < rem * (q + 1) THEN i // (q + 1)
                 ELSE rem + (i - rem * (q + 1)) // greatest(q, 1) END AS INTEGER) AS batch
FROM p
"""

ARCHIVE_DELIVERY_SUMMARY = f"""
WITH s AS ({ARCHIVE_SELECT_CONFIG}),
k AS (SELECT DISTINCT 'docs/output/' || output_file_name AS source_key FROM s),
present AS (SELECT DISTINCT key FROM object_put WHERE bucket = 'crm-ops-documents')
SELECT 'CGA' AS template, '2024-02-10-13-00' AS folder, (SELECT count(*) FROM s) AS requested,
       count(p.key) AS transferred, count(*) - count(p.key) AS missing
FROM k LEFT JOIN present p ON p.key = k.source_key
"""

ARCHIVE_STATUS_UPDATE = f"""
WITH ready AS (SELECT *, row_number() OVER (PARTITION BY input_file_name ORDER BY start_date DESC, id DESC) AS rn
               FROM doc_job WHERE {_ELIGIBLE} AND description LIKE 'SIL%'),
sel AS (SELECT * FROM ready WHERE rn = 1),
present AS (SELECT DISTINCT key FROM object_put WHERE bucket = 'crm-ops-documents'),
outc AS (
    SELECT DISTINCT s.output_file_name,
           CASE WHEN p.key IS NOT NULL THEN 'transferred' ELSE 'missing' END AS outcome
    FROM sel s LEFT JOIN present p ON p.key = 'docs/output/' || s.output_file_name
),
done AS (SELECT DISTINCT output_file_name FROM outc WHERE outcome = 'transferred'),
keep AS (SELECT DISTINCT s.id FROM sel s
         JOIN outc o ON o.output_file_name = s.output_file_name AND o.outcome <> 'transferred'),
st AS (
    SELECT j.*,
        CASE WHEN (SELECT count(*) FROM done) = 0 OR j.archival_status <> 'READY' THEN j.archival_status
             WHEN j.output_file_name IN (SELECT output_file_name FROM done) THEN 'ARCHIVED'
             WHEN j.id IN (SELECT id FROM keep) THEN 'READY'
             WHEN j.input_file_name IN (SELECT input_file_name FROM sel) THEN 'ARCHIVAL SKIPPED'
             ELSE j.archival_status END AS new_status
    FROM doc_job j
)
SELECT id, input_file_name, output_file_name, description, cga, new_status AS archival_status, start_date,
       CASE WHEN new_status <> archival_status THEN TIMESTAMP '2024-02-10 12:00:00' ELSE archival_time END
           AS archival_time
FROM st
"""

ARCHIVE_BACKLOG = f"""
WITH j AS (
    SELECT *, CASE WHEN description LIKE 'SIL%' THEN 'SIL' WHEN description LIKE 'Apollo%' THEN 'Apollo'
                   WHEN description LIKE 'Report%' THEN 'Report' END AS tpl
    FROM doc_job WHERE archival_status = 'READY'
),
e AS (SELECT *, row_number() OVER (PARTITION BY input_file_name, tpl ORDER BY start_date DESC, id DESC) AS rn
      FROM j WHERE output_file_name IS NOT NULL AND output_file_name <> '' AND tpl IS NOT NULL
        AND start_date >= TIMESTAMP '2024-01-11 00:00:00'),
w AS (SELECT input_file_name, tpl, id AS winner FROM e WHERE rn = 1),
x AS (
    SELECT j.id, j.input_file_name, j.start_date,
        CASE WHEN j.output_file_name IS NULL OR j.output_file_name = '' THEN 'no_output'
             WHEN j.tpl IS NULL THEN 'no_template'
             WHEN j.start_date < TIMESTAMP '2024-01-11 00:00:00' THEN 'too_old'
             WHEN w.winner <> j.id THEN 'superseded' END AS reason,
        CAST(floor(epoch_us(TIMESTAMP '2024-02-10 12:00:00' - j.start_date) / 86400000000) AS BIGINT) AS age_days
    FROM j LEFT JOIN w ON w.input_file_name = j.input_file_name AND w.tpl = j.tpl
)
SELECT * FROM x WHERE reason IS NOT NULL
"""

MISSING_DOCUMENTS = """
SELECT id, input_file_name, output_file_name, description, start_date FROM doc_job j
WHERE archival_status = 'READY' AND output_file_name IS NOT NULL AND output_file_name <> ''
  AND NOT EXISTS (SELECT 1 FROM object_put o WHERE o.bucket = 'crm-ops-documents'
                  AND o.key = 'docs/output/' || j.output_file_name)
"""

ORPHAN_DOC_META = """
WITH m AS (SELECT DISTINCT ds_id, job_id FROM doc_meta),
n AS (SELECT job_id, count(*) AS n FROM m GROUP BY job_id)
SELECT m.ds_id, m.job_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM doc_job j WHERE j.id = m.job_id) THEN 'orphan' ELSE 'multiple' END AS issue
FROM m JOIN n USING (job_id)
WHERE NOT EXISTS (SELECT 1 FROM doc_job j WHERE j.id = m.job_id) OR n.n >= 2
"""

_CURRENT = """
d AS (SELECT DISTINCT ON (sequencer) * FROM object_put),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY event_time DESC, sequencer DESC) AS rn,
             count(*) OVER (PARTITION BY bucket, key) AS versions
      FROM d)
"""

DOCUMENT_STORE_USAGE = f"""
WITH {_CURRENT}
SELECT bucket, split_part(key, '/', 1) AS folder, count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes,
       CAST(sum(versions - 1) AS BIGINT) AS superseded
FROM r WHERE rn = 1 GROUP BY bucket, split_part(key, '/', 1)
"""

LIST_FILES = f"""
WITH {_CURRENT}
SELECT key, size, etag, event_time AS last_write, versions
FROM r WHERE rn = 1 AND bucket = 'crm-ops-documents' AND starts_with(key, 'docs/output/')
"""

ARCHIVE_GAPS = """
WITH j AS (
    SELECT *, archival_status = 'ARCHIVED' AND EXISTS (
        SELECT 1 FROM object_put o WHERE o.bucket = 'crm-ops-documents' AND doc_job.output_file_name <> ''
        AND o.key = 'docs/output/' || doc_job.output_file_name
        AND CAST(o.event_time AS TIMESTAMP) <= doc_job.archival_time) AS sent
    FROM doc_job)
SELECT input_file_name,
       CASE WHEN bool_or(archival_status = 'ARCHIVED') THEN 'no_document' ELSE 'only_skipped' END AS reason,
       count(*) AS jobs, arg_max(id, (start_date, id)) AS last_job_id, max(archival_time) AS settled_at
FROM j GROUP BY input_file_name
HAVING NOT bool_or(archival_status = 'READY') AND NOT bool_or(sent)
   AND bool_or(archival_status IN ('ARCHIVED', 'ARCHIVAL SKIPPED'))
"""
