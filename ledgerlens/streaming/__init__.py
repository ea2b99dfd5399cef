"""Structured Streaming versions of the ledger jobs: scoping, flagging, lookups and kept-current aggregates."""
