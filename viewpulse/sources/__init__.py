"""Sources and sinks: table scans, channel messages, exports, synthetic events, state."""
