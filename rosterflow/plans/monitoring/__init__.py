"""Jobs that detect data loss, lag and failures from the topic, checkpointed offsets and logs."""
