"""DataFrame operators.  None of them knows about any particular data domain."""
