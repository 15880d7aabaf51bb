"""Writers: quoted CSV extracts, JSON zones, keyed lookup tables, table loads."""
