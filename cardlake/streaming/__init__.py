"""Structured Streaming consumers of the change topics."""

from .alerts import Thresholds, alert_stream, fraud_alerts_of

__all__ = ["Thresholds", "alert_stream", "fraud_alerts_of"
           ]
