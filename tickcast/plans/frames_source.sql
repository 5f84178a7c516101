-- Landed frames, one row per frame id (repeated rows of a frame are copies).
SELECT DISTINCT frame_id, conn_id, received_at, payload FROM ticker_frames
