"""Jobs that write data.

A job that modifies the store takes its path, reads the latest version and publishes its changes in one atomic
commit. An interrupted job leaves the tables unchanged and can safely be rerun.
"""
