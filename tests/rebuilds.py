"""Reference results for revised accounts: apply revisions to the whole panel in SQL, then do a full rebuild."""

from datetime import date

import pyarrow as pa

from tests.support import run_sql, run_reference_sql


def build_revised_panel(data_dir: str, as_of: date = date.max) -> pa.Table:
    """Return the panel with all revisions received before ``as_of`` applied."""
    received_revisions = run_sql(
        data_dir,
        f"SELECT * FROM indicator_revisions WHERE received_at < DATE '{as_of}'",
    )
    return run_reference_sql(
        data_dir, "extend_panel_year", indicator_revisions=received_revisions
    )


def rebuild_accounts(
    data_dir: str, query: str, as_of: date = date.max, **table_overrides: pa.Table
) -> pa.Table:
    """Rebuild all accounts from the revised panel and run ``query``, which reads them from the ``stated`` CTE."""
    panel = build_revised_panel(data_dir, as_of)
    return run_reference_sql(
        data_dir,
        "regional_accounts_batch",
        query,
        indicator_panel=panel,
        **table_overrides,
    )
