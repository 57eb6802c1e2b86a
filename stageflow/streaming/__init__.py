"""Structured Streaming variants: incremental promotion and incremental audit."""

from stageflow.streaming.audit import audit_stream
from stageflow.streaming.promote import append_once, promote_stream, staging_stream

__all__ = ["append_once", "audit_stream", "promote_stream", "staging_stream"]
