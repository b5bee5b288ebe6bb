"""Source table readers and fault-tolerant output writers."""
