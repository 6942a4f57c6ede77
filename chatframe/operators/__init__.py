"""DataFrame-to-DataFrame operators: messages, reminders, changes, expenses,
sessions, decision matrices and reply rendering."""
