from trisketch.cli import main

main()
