"""Named jobs over a folder of tables.

Each public function takes a session and the folder holding the tables and
returns the job's result as a DataFrame. Streaming jobs run to the end of
their input, then return what they wrote, read back as a table.
"""
