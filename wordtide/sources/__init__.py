"""Sources of messages and saved offsets: tables, brokers, exported files and replays."""
