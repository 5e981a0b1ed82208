"""Reports on turnover trends and the senders, accounts and operations that drive them."""
