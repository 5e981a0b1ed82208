SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset, received_at) FROM accepted_messages
