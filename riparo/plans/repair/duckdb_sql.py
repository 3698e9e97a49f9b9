"""DuckDB statements stating what the repair queries return.

They read the tables by name (``crm_asset``, ``crm_contract``, ...) and use
``as_of = 2024-02-10 12:00:00``.  Tests run them next to the Spark jobs and
compare the results; they are written from the rules, not from the jobs.
"""

LIFECYCLE_PREDICATE = """
    (type IN ('CLOSE_CONTRACT', 'CONTRACT_RECONNECTION')
     OR (type = 'CHANGE_CONSISTENCY' AND og_action__c = 'CEASE'))
    AND status IN ('COMPLETED', 'Completato', 'SUBMITTED', 'EXECUTION', 'Activated')
"""

# Latest lifecycle order per (contract_id, side), as CTEs ending in ``latest``.
LATEST_ORDER_CTES = f"""
lc AS (SELECT DISTINCT * FROM crm_order WHERE {LIFECYCLE_PREDICATE}),
sides AS (
    SELECT childcontracttv__c AS contract_id, 'tv' AS side, * FROM lc WHERE childcontracttv__c IS NOT NULL
    UNION ALL
    SELECT childcontractbb__c AS contract_id, 'bb' AS side, * FROM lc WHERE childcontractbb__c IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY contract_id, side
        ORDER BY strptime(createddate, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, id DESC) AS rn
    FROM sides
),
latest AS (SELECT * FROM ranked WHERE rn = 1)
"""

LATEST_LIFECYCLE_ORDER = f"""
WITH {LATEST_ORDER_CTES}
SELECT contract_id, side, id AS order_id, type, status, og_action__c, offertype__c, createddate
FROM latest
"""

ACTIVATION_DATE_BACKFILL = """
WITH a AS (SELECT DISTINCT * FROM crm_asset),
     c AS (SELECT DISTINCT * FROM crm_contract),
     rt AS (SELECT DISTINCT id, name FROM crm_recordtype)
SELECT DISTINCT
    a.id AS assetid,
    a.productcode,
    c.order_number__c AS order_number,
    a.status AS asset_status,
    a.vlocity_cmt__activationdate__c AS asset_activ_date,
    c.startdate AS contract_startdate,
    a.createddate AS asset_createddate,
    rt.name AS recordtypename,
    CASE WHEN a.createddate IS NULL OR c.startdate IS NULL THEN NULL
         ELSE strftime(greatest(strptime(a.createddate, '%Y-%m-%d %H:%M:%S'),
                                strptime(c.startdate, '%Y-%m-%d %H:%M:%S')), '%Y-%m-%d')
    END AS date_to_update,
    '2024-02-10 12:00' AS update_time
FROM a
JOIN c ON a.childcontract__c = c.id
JOIN rt ON c.recordtypeid = rt.id
WHERE a.status = 'ATTIVO' AND a.vlocity_cmt__activationdate__c IS NULL
  AND c.status = 'ATTIVO' AND rt.name IN ('TV', 'MA', 'BB')
  AND (c.startdate IS NULL OR a.createddate IS NOT NULL)
"""

_ISO = "'%Y-%m-%dT%H:%M:%S.%g+0000'"

# Ceased-contract summary, as CTEs ending in ``summary``.
SUMMARY_CTES = f"""
{LATEST_ORDER_CTES},
rt AS (SELECT DISTINCT id, name FROM crm_recordtype),
c AS (
    SELECT DISTINCT c.id, c.order_number__c, c.data_cessazione_dt__c, c.recordtypename__c, rt.name AS rt_name
    FROM crm_contract c JOIN rt ON c.recordtypeid = rt.id
    WHERE c.status = 'CESSATO' AND c.recordtypename__c IS NOT NULL AND c.recordtypename__c <> 'HW'
),
a AS (
    SELECT DISTINCT id, childcontract__c, rootproductspec__c FROM crm_asset
    WHERE status = 'ATTIVO' AND productcode IS NOT NULL AND productcode NOT LIKE '%PENAL%'
      AND productcode NOT IN ('EXIT_FEE_TV', 'COSTI_DI_DISATTIVAZIONE_TV', 'COSTI_DI_CESSAZIONE_BB')
),
cnt AS (
    SELECT c.id, count(DISTINCT CASE
        WHEN c.recordtypename__c = 'TV' AND (a.rootproductspec__c <> 'TELCO' OR a.rootproductspec__c IS NULL) THEN a.id
        WHEN c.recordtypename__c = 'BB' AND a.rootproductspec__c = 'TELCO' THEN a.id
        ELSE 'NA' END) AS n
    FROM c JOIN a ON a.childcontract__c = c.id
    GROUP BY c.id
),
summary AS (
    SELECT cnt.n AS numero_asset_attivi, c.id AS contratto_id, c.order_number__c, c.data_cessazione_dt__c,
           c.recordtypename__c,
           tv.type AS type_tv, tv.status AS status_tv, tv.og_action__c AS og_action_tv,
           bb.type AS type_bb, bb.status AS status_bb, bb.og_action__c AS og_action_bb,
           strftime(strptime(tv.createddate, '%Y-%m-%d %H:%M:%S'), {_ISO}) AS createddate_tv,
           strftime(strptime(bb.createddate, '%Y-%m-%d %H:%M:%S'), {_ISO}) AS createddate_bb
    FROM c
    JOIN cnt ON cnt.id = c.id
    LEFT JOIN latest tv ON tv.contract_id = c.id AND tv.side = 'tv' AND tv.offertype__c = c.rt_name
    LEFT JOIN latest bb ON bb.contract_id = c.id AND bb.side = 'bb' AND bb.offertype__c = c.rt_name
)
"""

CEASED_CONTRACT_SUMMARY = f"WITH {SUMMARY_CTES} SELECT * FROM summary"

# Termination patches, as CTEs ending in ``termination``.
TERMINATION_CTES = f"""
{SUMMARY_CTES},
cand AS (
    SELECT DISTINCT id, childcontract__c, rootproductspec__c FROM crm_asset
    WHERE status = 'ATTIVO' AND productcode IS NOT NULL AND productcode NOT LIKE '%PENAL%'
      AND productcode NOT IN ('EXIT_FEE_TV', 'COSTI_DI_DISATTIVAZIONE_TV', 'COSTI_DI_CESSAZIONE_BB',
                              'COSTI_DI_MIGRAZIONE_BB', 'COSTI_RIATTIVAZIONE_BB')
),
termination AS (
    SELECT cand.id, 'CESSATO' AS status, 'Deleted' AS vlocity_cmt__provisioningstatus__c,
           s.createddate_bb AS vlocity_cmt__disconnectdate__c, 'Disconnect' AS vlocity_cmt__action__c
    FROM summary s JOIN cand ON cand.childcontract__c = s.contratto_id
    WHERE s.recordtypename__c = 'BB' AND cand.rootproductspec__c = 'TELCO'
    UNION ALL
    SELECT cand.id, 'CESSATO', 'Deleted', s.createddate_tv, 'Disconnect'
    FROM summary s JOIN cand ON cand.childcontract__c = s.contratto_id
    WHERE s.recordtypename__c IN ('TV', 'MA')
      AND (cand.rootproductspec__c NOT IN ('TELCO', 'LLAMA') OR cand.rootproductspec__c IS NULL)
)
"""

ASSET_TERMINATION = f"WITH {TERMINATION_CTES} SELECT * FROM termination"

EMAIL_CTES = """
c AS (SELECT DISTINCT id, billing_id__c FROM crm_contract
      WHERE status = 'ATTIVO' AND recordtypename__c IN ('TV', 'BB', 'MA')),
acc AS (SELECT DISTINCT * FROM crm_account),
ct AS (SELECT DISTINCT * FROM crm_contact),
email AS (
    SELECT ct.id AS id, b.vlocity_cmt__billingemailaddress__c AS email_to_update, c.id AS contract_id
    FROM c
    JOIN acc b ON c.billing_id__c = b.id
    JOIN acc p ON b.parentid = p.id
    JOIN ct ON p.vlocity_cmt__personcontactid__c = ct.id
    WHERE b.vlocity_cmt__billdeliverymethod__c = 'ELETTRONICO'
      AND b.vlocity_cmt__billingemailaddress__c IS NOT NULL
      AND ct.email IS NULL
)
"""

CONTACT_EMAIL_BACKFILL = f"WITH {EMAIL_CTES} SELECT id, email_to_update FROM email"

REASON_CTES = f"""
{LATEST_ORDER_CTES},
any_side AS (
    SELECT *, row_number() OVER (
        PARTITION BY contract_id
        ORDER BY strptime(createddate, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, id DESC) AS rn2
    FROM sides
),
lo AS (SELECT * FROM any_side WHERE rn2 = 1),
rt AS (SELECT DISTINCT id, name FROM crm_recordtype),
c AS (
    SELECT DISTINCT c.*, rt.name AS rt_name FROM crm_contract c JOIN rt ON c.recordtypeid = rt.id
    WHERE c.status = 'CESSATO' AND c.causale_cessazione__c IS NULL
      AND c.recordtypename__c IN ('BB', 'TV', 'MA')
),
reason AS (
    SELECT c.id, 'BONIFICA DA IT' AS causale_cessazione__c, c.order_number__c, c.status AS contract_status,
           c.recordtypename__c, c.data_cessazione_dt__c, c.data_richiesta_cessazione_dt__c,
           lo.id AS ordine_id, lo.type AS ordine_tipo, lo.status AS ordine_status,
           strftime(strptime(lo.createddate, '%Y-%m-%d %H:%M:%S'), {_ISO}) AS ordine_created_at,
           lo.og_schedulateddate__c
    FROM c JOIN lo ON lo.contract_id = c.id
    WHERE lo.offertype__c = c.rt_name AND lo.type <> 'CONTRACT_RECONNECTION'
      AND lo.status IN ('COMPLETED', 'Completato')
)
"""

TERMINATION_REASON_CANDIDATES = f"WITH {REASON_CTES} SELECT * FROM reason"

TERMINATION_REASON_BACKFILL = f"WITH {REASON_CTES} SELECT * FROM reason ORDER BY id LIMIT 5"

DEFECT_SUMMARY = f"""
WITH act AS ({ACTIVATION_DATE_BACKFILL}),
     term AS ({ASSET_TERMINATION}),
     em AS ({CONTACT_EMAIL_BACKFILL}),
     rs AS ({TERMINATION_REASON_CANDIDATES})
SELECT 'activation_date' AS defect, count(*) AS rows, count(DISTINCT assetid) AS targets,
       count(*) FILTER (WHERE date_to_update IS NULL) AS null_patches FROM act
UNION ALL
SELECT 'asset_termination', count(*), count(DISTINCT id),
       count(*) FILTER (WHERE vlocity_cmt__disconnectdate__c IS NULL) FROM term
UNION ALL
SELECT 'contact_email', count(*), count(DISTINCT id),
       count(*) FILTER (WHERE email_to_update IS NULL) FROM em
UNION ALL
SELECT 'termination_reason', count(*), count(DISTINCT id),
       count(*) FILTER (WHERE causale_cessazione__c IS NULL) FROM rs
"""

ASSET_COLUMNS = [
    "id", "name", "childcontract__c", "status", "productcode", "rootproductspec__c", "createddate",
    "vlocity_cmt__activationdate__c", "vlocity_cmt__provisioningstatus__c",
    "vlocity_cmt__disconnectdate__c", "vlocity_cmt__action__c", "lastmodifieddate",
]
CONTACT_COLUMNS = ["id", "firstname", "lastname", "email", "accountid", "createddate"]
CONTRACT_COLUMNS = [
    "id", "contractnumber", "recordtypeid", "recordtypename__c", "status", "order_number__c",
    "startdate", "billing_id__c", "causale_cessazione__c", "data_richiesta_cessazione_dt__c",
    "data_cessazione_dt__c", "createddate", "lastmodifieddate",
]


def _patched(table: str, columns: list[str], feed_sql: str, feed_key: str, patches: dict) -> str:
    aggs = ", ".join(f"min({src}) AS p_{dst}" for dst, src in patches.items())
    select = ", ".join(
        f"coalesce(p.p_{c}, t.{c}) AS {c}" if c in patches else f"t.{c}" for c in columns
    )
    return f"""
WITH feed AS ({feed_sql}),
p AS (SELECT {feed_key} AS k, {aggs} FROM feed WHERE {feed_key} IS NOT NULL GROUP BY {feed_key}),
t AS (SELECT DISTINCT * FROM {table})
SELECT {select} FROM t LEFT JOIN p ON p.k = t.id
"""


APPLY_ACTIVATION_FEED = _patched(
    "crm_asset", ASSET_COLUMNS, ACTIVATION_DATE_BACKFILL, "assetid",
    {"vlocity_cmt__activationdate__c": "date_to_update"},
)
APPLY_TERMINATION_FEED = _patched(
    "crm_asset", ASSET_COLUMNS, ASSET_TERMINATION, "id",
    {c: c for c in ["status", "vlocity_cmt__provisioningstatus__c", "vlocity_cmt__disconnectdate__c",
                    "vlocity_cmt__action__c"]},
)
APPLY_EMAIL_FEED = _patched(
    "crm_contact", CONTACT_COLUMNS, CONTACT_EMAIL_BACKFILL, "id", {"email": "email_to_update"}
)
APPLY_REASON_FEED = _patched(
    "crm_contract", CONTRACT_COLUMNS, TERMINATION_REASON_BACKFILL, "id",
    {"causale_cessazione__c": "causale_cessazione__c"},
)

CONTRACT_STATE_HISTORY = """
WITH o AS (
    SELECT DISTINCT id, type, offertype__c, createddate::TIMESTAMP AS ts,
           unnest([childcontracttv__c, childcontractbb__c]) AS contract_id
    FROM crm_order
    WHERE status IN ('COMPLETED', 'Completato') AND createddate IS NOT NULL
      AND (type IN ('CLOSE_CONTRACT', 'CONTRACT_RECONNECTION')
           OR (type = 'CHANGE_CONSISTENCY' AND og_action__c = 'CEASE'))),
e AS (
    SELECT DISTINCT o.contract_id, o.ts, o.id, CASE type WHEN 'CONTRACT_RECONNECTION' THEN 'open' ELSE 'closed' END AS state
    FROM o JOIN crm_contract c ON c.id = o.contract_id
    JOIN crm_recordtype r ON r.id = c.recordtypeid AND r.name = o.offertype__c
    QUALIFY row_number() OVER (PARTITION BY o.contract_id, o.ts ORDER BY o.id DESC) = 1),
t AS (
    SELECT * FROM e
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY contract_id ORDER BY ts))
SELECT contract_id, state, ts AS valid_from,
       lead(ts) OVER (PARTITION BY contract_id ORDER BY ts) AS valid_to, id AS order_id
FROM t
"""

UNREPAIRED_RECORDS = """
WITH c AS (SELECT DISTINCT c.id, c.status, c.startdate, c.recordtypename__c AS line, c.causale_cessazione__c AS cause,
                  c.billing_id__c AS billing, r.name AS rt
           FROM crm_contract c LEFT JOIN crm_recordtype r ON r.id = c.recordtypeid),
undated AS (
    SELECT DISTINCT a.id, CASE WHEN c.startdate IS NULL THEN 'no_start_date' ELSE 'no_created_date' END AS reason
    FROM crm_asset a JOIN c ON c.id = a.childcontract__c
    WHERE a.status = 'ATTIVO' AND a.vlocity_cmt__activationdate__c IS NULL AND c.status = 'ATTIVO'
      AND c.rt IN ('TV', 'MA', 'BB') AND (c.startdate IS NULL OR a.createddate IS NULL)),
o AS (SELECT DISTINCT id, type, status, offertype__c AS offer, createddate AS ts, childcontracttv__c AS tv, childcontractbb__c AS bb
      FROM crm_order
      WHERE status IN ('COMPLETED', 'Completato', 'SUBMITTED', 'EXECUTION', 'Activated')
        AND (type IN ('CLOSE_CONTRACT', 'CONTRACT_RECONNECTION') OR (type = 'CHANGE_CONSISTENCY' AND og_action__c = 'CEASE'))),
placed AS (SELECT *, tv AS contract, 'tv' AS side FROM o UNION ALL SELECT *, bb, 'bb' FROM o),
side AS (SELECT * FROM placed WHERE contract IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY contract, side ORDER BY ts DESC NULLS LAST, id DESC) = 1),
latest AS (SELECT * FROM side QUALIFY row_number() OVER (PARTITION BY contract ORDER BY ts DESC NULLS LAST, id DESC) = 1),
unended AS (
    SELECT DISTINCT a.id
    FROM crm_asset a JOIN c ON c.id = a.childcontract__c
    LEFT JOIN side s ON s.contract = c.id AND s.offer = c.rt AND s.side = CASE c.line WHEN 'BB' THEN 'bb' ELSE 'tv' END
    WHERE a.status = 'ATTIVO' AND c.status = 'CESSATO' AND c.rt IS NOT NULL AND s.ts IS NULL
      AND a.productcode NOT LIKE '%PENAL%' AND a.productcode NOT IN ('EXIT_FEE_TV', 'COSTI_DI_DISATTIVAZIONE_TV',
          'COSTI_DI_CESSAZIONE_BB', 'COSTI_DI_MIGRAZIONE_BB', 'COSTI_RIATTIVAZIONE_BB')
      AND ((c.line = 'BB' AND a.rootproductspec__c = 'TELCO')
           OR (c.line IN ('TV', 'MA') AND coalesce(a.rootproductspec__c, '') NOT IN ('TELCO', 'LLAMA')))),
silent AS (
    SELECT k.id FROM c
    JOIN crm_account b ON b.id = c.billing JOIN crm_account p ON p.id = b.parentid
    JOIN crm_contact k ON k.id = p.vlocity_cmt__personcontactid__c
    WHERE c.status = 'ATTIVO' AND c.line IN ('TV', 'MA', 'BB') AND k.email IS NULL
      AND b.vlocity_cmt__billdeliverymethod__c = 'ELETTRONICO'
    GROUP BY k.id HAVING count(b.vlocity_cmt__billingemailaddress__c) = 0),
unreasoned AS (
    SELECT c.id, CASE WHEN l.contract IS NULL THEN 'no_order' WHEN l.offer IS DISTINCT FROM c.rt THEN 'other_line'
                      WHEN l.type = 'CONTRACT_RECONNECTION' THEN 'reconnected'
                      WHEN l.status NOT IN ('COMPLETED', 'Completato') THEN 'not_completed' END AS reason
    FROM c LEFT JOIN latest l ON l.contract = c.id
    WHERE c.status = 'CESSATO' AND c.cause IS NULL AND c.line IN ('TV', 'MA', 'BB') AND c.rt IS NOT NULL)
SELECT 'activation_date_fix' AS automation_name, id AS record_id, reason FROM undated
UNION ALL SELECT 'asset_termination_fix', id, 'no_order_date' FROM unended
UNION ALL SELECT 'contact_email_fix', id, 'no_billing_email' FROM silent
UNION ALL SELECT 'termination_reason_fix', id, reason FROM unreasoned WHERE reason IS NOT NULL
"""
