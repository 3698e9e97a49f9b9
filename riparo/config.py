"""Business literals of the CRM estate, kept together as frozen defaults."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_AS_OF = "2024-02-10 12:00:00"

# CRM status values (Italian): active, ceased.
ATTIVO = "ATTIVO"
CESSATO = "CESSATO"

# Product lines named by record types.
PRODUCT_LINES_REPAIRED = ("TV", "MA", "BB")

# Lifecycle orders: closures and reconnections, and consistency changes that cease.
LIFECYCLE_TYPES = ("CLOSE_CONTRACT", "CONTRACT_RECONNECTION")
CONSISTENCY_TYPE = "CHANGE_CONSISTENCY"
CEASE_ACTION = "CEASE"
LIFECYCLE_STATUSES = ("COMPLETED", "Completato", "SUBMITTED", "EXECUTION", "Activated")
COMPLETED_STATUSES = ("COMPLETED", "Completato")
RECONNECTION_TYPE = "CONTRACT_RECONNECTION"

# Fee product codes that never count as chargeable assets of a ceased contract.
FEE_CODES_SUMMARY = ("EXIT_FEE_TV", "COSTI_DI_DISATTIVAZIONE_TV", "COSTI_DI_CESSAZIONE_BB")
# Fee product codes that are never terminated.
FEE_CODES_TERMINATION = (
    "EXIT_FEE_TV",
    "COSTI_DI_DISATTIVAZIONE_TV",
    "COSTI_DI_CESSAZIONE_BB",
    "COSTI_DI_MIGRAZIONE_BB",
    "COSTI_RIATTIVAZIONE_BB",
)
PENALTY_MARK = "PENAL"

# Termination patch values.
PROVISIONING_DELETED = "Deleted"
ACTION_DISCONNECT = "Disconnect"

# Default termination reason written by the repair: "cleaned up by IT".
DEFAULT_REASON = "BONIFICA DA IT"

# Billing delivery method that allows the e-mail repair.
ELECTRONIC_BILLING = "ELETTRONICO"

# Repair automations and the rule each runs.
AUTOMATIONS = {
    "activation_date_fix": "activation_date_backfill",
    "asset_termination_fix": "asset_termination",
    "contact_email_fix": "contact_email_backfill",
    "termination_reason_fix": "termination_reason_backfill",
}

# Run-ledger texts.
LEDGER_STARTED = "STARTED"
LEDGER_SKIPPED = "SKIPPED"
LEDGER_FAILED = "Failed"
LEDGER_COMPLETED = "COMPLETED"
LEDGER_PARTIAL = "PARTIAL_FAILURE"
LEDGER_FAILURE = "FAILURE"
NO_RECORDS_NOTE = "NO RECORDS TO UPDATE"
SUCCESS_NOTE = "Successful"
FAILURE_NOTE = "Failure at Appflow, please check the CSV"
EXECUTION_SUCCESSFUL = "Successful"
EXECUTION_IN_PROGRESS = "InProgress"


@dataclass(frozen=True)
class ArchiveTemplate:
    """How one document template is selected and written to the manifest."""

    name: str
    description_prefix: str | None
    delimiter: str
    manifest_skips: str


# Archive templates: contracts, digital signatures, work-order reports, terms documents.
TEMPLATES = {
    "CONTRATTO": ArchiveTemplate("CONTRATTO", "SIL", "||", ""),
    "DIGITAL": ArchiveTemplate("DIGITAL", "Apollo", "#", "input_file_name"),
    "SOAS": ArchiveTemplate("SOAS", "Report", "#", "input_file_name"),
    "CGA": ArchiveTemplate("CGA", None, "|", "output_file_name"),
}
DOC_READY = "READY"
DOC_ARCHIVED = "ARCHIVED"
DOC_SKIPPED = "ARCHIVAL SKIPPED"
LOOKBACK_DAYS = 30
WORK_ORDER_TAG = "SOAS"
COMPLETION_MARKER = "STARTDMS"
MANIFEST_FILE = "index.csv"
ARCHIVE_TZ = "Europe/Rome"

# Object store layout.
DOCUMENTS_BUCKET = "crm-ops-documents"
DOCUMENTS_PREFIX = "docs/output/"
UPLOADS_BUCKET = "crm-ops-uploads"
UPLOADS_PREFIX = "repricing/incoming/"
UPLOADS_ERROR_PREFIX = "repricing/error-files/"
AUTOMATION_BUCKET = "crm-ops-automation"
ERROR_LOG_PREFIX = "automation/error-logs/"

# Upload intake.
DEFAULT_ROW_LIMIT = 1000
UPLOADED = "UPLOADED"
