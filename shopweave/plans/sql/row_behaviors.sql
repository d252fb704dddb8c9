-- One row per raw message row and true behaviour flag.
SELECT line_no, type, happened_first_time, happened_last_time
FROM raw_messages, LATERAL (VALUES
    (is_opened, 'opened', opened_first_time_at, opened_last_time_at),
    (is_clicked, 'clicked', clicked_first_time_at, clicked_last_time_at),
    (is_unsubscribed, 'unsubscribed', unsubscribed_at, NULL),
    (is_hard_bounced, 'hard_bounced', hard_bounced_at, NULL),
    (is_soft_bounced, 'soft_bounced', soft_bounced_at, NULL),
    (is_complained, 'complained', complained_at, NULL),
    (is_blocked, 'blocked', blocked_at, NULL),
    (is_purchased, 'purchased', purchased_at, NULL)
) flags(shown, type, happened_first_time, happened_last_time)
WHERE shown
