"""The enrichment and the key profile over fact files arriving as a stream."""

from starskew.streaming.enrich import stream_enrich
from starskew.streaming.load import stream_load
from starskew.streaming.profile import running_key_profile, stream_key_counts, stream_key_sketches
from starskew.streaming.source import fact_stream

__all__ = ["fact_stream", "running_key_profile", "stream_enrich", "stream_key_counts", "stream_key_sketches", "stream_load"]
