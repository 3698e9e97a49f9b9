"""DuckDB statements stating what the ledger and execution queries return at
``as_of = 2024-02-10 12:00:00``."""

_LATEST = """
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY executionId
            ORDER BY lastUpdatedAt DESC, (executionStatus = 'InProgress') ASC, executionStatus ASC) AS rn
        FROM writeback_execution) WHERE rn = 1
)
"""

EXECUTION_LATEST_STATE = f"""
WITH {_LATEST}
SELECT executionId, flowName, ledger_id, executionStatus, startedAt, lastUpdatedAt,
       executionResult.recordsProcessed AS records_processed, executionResult.putFailuresCount AS put_failures
FROM cur
"""

RECENT_EXECUTIONS_PER_FLOW = f"""
WITH {_LATEST},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY flowName ORDER BY startedAt DESC, executionId ASC) AS INTEGER) AS rank
      FROM cur)
SELECT flowName, rank, executionId, executionStatus, startedAt FROM r WHERE rank <= 10
"""

LATEST_RUN_TODAY = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY automation_name ORDER BY start_date DESC, id DESC) AS rn
           FROM run_ledger
           WHERE start_date >= TIMESTAMP '2024-02-10 00:00:00' AND start_date < TIMESTAMP '2024-02-11 00:00:00')
SELECT automation_name, id, start_date, status FROM t WHERE rn = 1
"""

LEDGER_DAILY_SUMMARY = """
SELECT automation_name, CAST(start_date AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'STARTED') AS started,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE status = 'PARTIAL_FAILURE') AS partial,
       count(*) FILTER (WHERE status = 'FAILURE') AS failure,
       count(*) FILTER (WHERE status = 'SKIPPED') AS skipped,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       CAST(coalesce(sum(total_records), 0) AS BIGINT) AS total_records,
       CAST(coalesce(sum(passed_records), 0) AS BIGINT) AS passed_records,
       CAST(coalesce(sum(failed_records), 0) AS BIGINT) AS failed_records
FROM run_ledger GROUP BY automation_name, CAST(start_date AS DATE)
"""

STALE_OPEN_RUNS = f"""
WITH {_LATEST},
per_run AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY lastUpdatedAt DESC, executionId DESC) AS rn2
    FROM cur) WHERE rn2 = 1),
x AS (
    SELECT l.id, l.automation_name, l.start_date,
           CASE WHEN p.executionId IS NULL THEN 'none'
                WHEN p.executionStatus = 'InProgress' THEN 'InProgress' END AS state,
           CAST(floor(epoch_us(TIMESTAMP '2024-02-10 12:00:00' - l.start_date) / 3600000000) AS BIGINT) AS age_hours
    FROM run_ledger l LEFT JOIN per_run p ON p.ledger_id = l.id
    WHERE l.status = 'STARTED' AND l.start_date < TIMESTAMP '2024-02-09 12:00:00'
)
SELECT * FROM x WHERE state IS NOT NULL
"""
