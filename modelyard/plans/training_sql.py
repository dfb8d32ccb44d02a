"""DuckDB statements over the raw ``training_log`` view that state what the training-log jobs return."""

# The per-epoch history: events once, the latest attempt per run, epoch and split.
TRAINING_HISTORY_SQL = """
WITH events AS (SELECT DISTINCT * FROM training_log),
latest AS (
  SELECT run_id, epoch, split, max(attempt) AS attempt FROM events GROUP BY run_id, epoch, split
)
SELECT e.run_id, e.epoch, e.split, max(e.task) AS task, e.attempt,
       avg(e.loss) AS loss, avg(e.accuracy) AS accuracy, count(*) AS n_events,
       max(e.logged_at) AS last_logged_at
FROM events e JOIN latest l USING (run_id, epoch, split, attempt)
GROUP BY e.run_id, e.epoch, e.split, e.attempt
"""

LEARNING_CURVE_SQL = f"""
WITH h AS ({TRAINING_HISTORY_SQL})
SELECT run_id, epoch,
       max(loss) FILTER (WHERE split = 'train') AS train_loss,
       max(loss) FILTER (WHERE split = 'val') AS val_loss,
       max(accuracy) FILTER (WHERE split = 'train') AS train_accuracy,
       max(accuracy) FILTER (WHERE split = 'val') AS val_accuracy
FROM h GROUP BY run_id, epoch
"""

BEST_CHECKPOINT_SQL = f"""
WITH h AS ({TRAINING_HISTORY_SQL}),
runs AS (SELECT DISTINCT run_id FROM h),
ranked AS (
  SELECT run_id, epoch, loss,
         row_number() OVER (PARTITION BY run_id ORDER BY loss, epoch) AS rn
  FROM h WHERE split = 'val' AND NOT isnan(loss)
)
SELECT r.run_id, CAST(b.epoch AS INTEGER) AS best_epoch, b.loss AS val_loss
FROM runs r LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) b USING (run_id)
"""

EPOCH_LOSS_REPORT_SQL = """
WITH events AS (SELECT DISTINCT * FROM training_log WHERE task = 'segmentation'),
latest AS (
  SELECT run_id, epoch, split, max(attempt) AS attempt FROM events GROUP BY run_id, epoch, split
),
used AS (SELECT e.* FROM events e JOIN latest l USING (run_id, epoch, split, attempt))
SELECT run_id, epoch,
       sum(loss) FILTER (WHERE split = 'train') AS total_loss,
       count(*) FILTER (WHERE split = 'train') AS n_batches,
       max(loss) FILTER (WHERE split = 'val') AS val_loss
FROM used WHERE (epoch + 1) % 2 = 0
GROUP BY run_id, epoch HAVING count(*) FILTER (WHERE split = 'train') > 0
"""

RUN_MONITOR_SQL = f"""
WITH h AS ({TRAINING_HISTORY_SQL}),
best AS ({BEST_CHECKPOINT_SQL}),
runs AS (
  SELECT run_id, max(task) AS task, max(attempt) AS attempt,
         CAST(max(epoch) FILTER (WHERE split = 'val') AS INTEGER) AS last_epoch
  FROM h GROUP BY run_id
),
counts AS (SELECT run_id, count(DISTINCT event_id) AS n_events FROM training_log GROUP BY run_id)
SELECT r.run_id, r.task, r.attempt, r.last_epoch, b.val_loss AS best_val_loss, b.best_epoch, c.n_events
FROM runs r JOIN best b USING (run_id) JOIN counts c USING (run_id)
"""
