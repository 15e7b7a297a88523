"""Definitions of the tables published by the warehouse jobs."""

from seatwise.sources.store import Table

ACCOUNTS = Table("accounts", key=("account_id",))
TIERS = Table("tiers", key=("contract_tier",))
CALENDAR = Table("calendar", key=("date_key",))
# Sorted for data skipping: capacity reports read one day of usage, and revenue reports read only
# won deals that have not ended.
USAGE = Table(
    "usage_snapshots", key=("recorded_date", "account_id"), sort_by=("recorded_date",)
)
DEALS = Table("deals", key=("deal_id",), sort_by=("deal_stage", "contract_end_date"))
WAREHOUSE = {table.name: table for table in (ACCOUNTS, TIERS, USAGE, DEALS)}

STATISTICS = Table("table_statistics", key=("table_name",))
TOLERATED_VIOLATIONS = Table("tolerated_violations")

REJECTED_CHANGES = Table("rejected_changes", key=("change_seq",))
REJECTED_READINGS = Table("rejected_readings", key=("reading_id",))
EXCEPTION_LOG = Table("exception_log", key=("ref_id", "flow", "reason"))

# All valid readings and their monthly totals, kept so that late-arriving readings can be merged.
VALID_READINGS = Table("valid_readings", key=("reading_id",))
MONTHLY_USAGE = Table("monthly_usage", key=USAGE.key)

# Restatements from each month-end close, and metrics for each end-to-end pipeline cycle.
RESTATEMENTS = Table("restatements", key=("close_id", "month_end"))
CYCLES = Table("cycles", key=("cycle_end",))

# Outbound CRM tables: each changed deal's margin and approver, and the deals to create.
CRM_FEEDBACK = Table("crm_feedback", key=("deal_id",))
CRM_PROPOSALS = Table("crm_proposals", key=("deal_id",))
