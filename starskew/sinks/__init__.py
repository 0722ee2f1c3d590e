"""Saving stages, exports and partitioned outputs under the shared folder."""
