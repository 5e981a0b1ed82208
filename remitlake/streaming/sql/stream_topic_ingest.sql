FROM accepted_messages
