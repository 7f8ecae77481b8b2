"""Loan-portfolio balance reporting and change feed on Spark.

The package turns a consumer-lending ledger (loans, installments, payments,
movements, customers, credit lines and small code tables) into one balance
record per loan, and runs the feed around it: finding the loans that changed
since the last poll, delivering their records as JSON, auditing the replies
and supervising the polling service from its run log.

Layout:

* ``sources``   -- reading the ledger with declared schemas, parameters, cursors.
* ``functions`` -- column expressions shared by many operators.
* ``operators`` -- DataFrame -> DataFrame building blocks and reports.
* ``plans``     -- the assembled balance report, incremental poll and delivery run.
* ``streaming`` -- Structured Streaming versions of the running counters.
"""

from loanfeed.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
