"""Sources: table and line readers, message-log decoding and parsing, generators, user readers."""
