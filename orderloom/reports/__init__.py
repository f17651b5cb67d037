"""Report functions that take store tables and a `Scope` and return a DataFrame.

Unless a report says otherwise, `revenue` is the sum of the order totals in cents, a sum over no values is 0,
labels are compared exactly, and ties in a top-N ranking are broken by its key columns.
"""
