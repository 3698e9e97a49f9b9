"""DuckDB statements stating what the data-quality queries return."""

from riparo.plans.repair.duckdb_sql import EMAIL_CTES

_DATE_COLUMNS = {
    "crm_contract": ["startdate", "createddate", "lastmodifieddate", "data_richiesta_cessazione_dt__c", "data_cessazione_dt__c"],
    "crm_asset": ["createddate", "lastmodifieddate"],
    "crm_order": ["createddate", "og_schedulateddate__c", "lastmodifieddate"],
    "crm_account": ["createddate"],
    "crm_contact": ["createddate"],
}

CRM_DATE_VALIDATION = "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id, {c} AS value FROM {t} "
    f"WHERE {c} IS NOT NULL AND NOT (regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
    for t, cols in _DATE_COLUMNS.items()
    for c in cols
) + ")"

CRM_DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, count(*) AS copies, count(DISTINCT t) AS versions "
    f"FROM {t} AS t GROUP BY id HAVING count(*) >= 2"
    for t in ("crm_contract", "crm_asset", "crm_order", "crm_account", "crm_contact", "crm_recordtype")
)

ORPHAN_ASSETS = """
SELECT DISTINCT a.id, a.childcontract__c, a.status,
       CASE WHEN a.childcontract__c IS NULL THEN 'null_ref' ELSE 'missing' END AS reason
FROM crm_asset a
WHERE a.childcontract__c IS NULL
   OR NOT EXISTS (SELECT 1 FROM crm_contract c WHERE c.id = a.childcontract__c)
"""

ORPHAN_ORDERS = """
WITH o AS (SELECT DISTINCT id, type, status, childcontracttv__c, childcontractbb__c FROM crm_order)
SELECT id AS order_id, 'none' AS side, CAST(NULL AS VARCHAR) AS contract_id, type, status FROM o
WHERE childcontracttv__c IS NULL AND childcontractbb__c IS NULL
UNION ALL
SELECT id, 'tv', childcontracttv__c, type, status FROM o
WHERE childcontracttv__c IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_contract c WHERE c.id = o.childcontracttv__c)
UNION ALL
SELECT id, 'bb', childcontractbb__c, type, status FROM o
WHERE childcontractbb__c IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_contract c WHERE c.id = o.childcontractbb__c)
"""

CONTRACT_RECORDTYPE_MISMATCH = """
WITH c AS (SELECT DISTINCT id, status, recordtypeid, recordtypename__c FROM crm_contract)
SELECT c.id, c.status, c.recordtypeid, c.recordtypename__c, rt.name AS recordtype_name
FROM c LEFT JOIN crm_recordtype rt ON rt.id = c.recordtypeid
WHERE c.recordtypename__c IS DISTINCT FROM rt.name
"""

BILLING_ACCOUNT_ORPHANS = """
WITH c AS (SELECT DISTINCT id, billing_id__c FROM crm_contract),
b AS (SELECT DISTINCT id, parentid FROM crm_account
      WHERE vlocity_cmt__billdeliverymethod__c IS NOT NULL OR vlocity_cmt__billingemailaddress__c IS NOT NULL)
SELECT 'contract_billing' AS kind, id, billing_id__c AS ref FROM c
WHERE billing_id__c IS NULL OR NOT EXISTS (SELECT 1 FROM crm_account a WHERE a.id = c.billing_id__c)
UNION ALL
SELECT 'account_parent', id, parentid FROM b
WHERE parentid IS NULL OR NOT EXISTS (SELECT 1 FROM crm_account a WHERE a.id = b.parentid)
"""

ID_SHORT_FORM = """
WITH ids AS (
    SELECT DISTINCT 'crm_contact' AS table_name, id FROM crm_contact
    UNION ALL SELECT DISTINCT 'crm_account', id FROM crm_account
    UNION ALL SELECT DISTINCT 'crm_contract', id FROM crm_contract
),
s AS (SELECT table_name, id, CASE WHEN length(id) < 4 THEN id ELSE substr(id, 1, length(id) - 3) END AS short_id FROM ids),
shared AS (SELECT table_name, short_id FROM s GROUP BY table_name, short_id HAVING count(*) >= 2)
SELECT s.table_name, s.id, s.short_id FROM s JOIN shared USING (table_name, short_id)
"""

EMAIL_CONFLICTS = f"""
WITH {EMAIL_CTES}
SELECT id AS contact_id, list_sort(list_distinct(list(email_to_update))) AS addresses, count(*) AS contracts
FROM email GROUP BY id HAVING count(DISTINCT email_to_update) >= 2
"""
