"""Jobs for a stream of chat posts: hashtag ranking, regex matching, relaying and archiving."""
